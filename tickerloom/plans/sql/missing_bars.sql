WITH bars AS (
    SELECT *, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_date
    FROM prices JOIN assets USING (ticker)
)
SELECT
    b.ticker, min(d.date) AS gap_start, max(d.date) AS gap_end,
    CAST(count(*) AS INT) AS missing_days
FROM bars b
JOIN (SELECT DISTINCT asset_class, date FROM bars) d
    ON d.asset_class = b.asset_class AND d.date > b.date AND d.date < b.next_date
GROUP BY b.ticker, b.date
