-- The recursion written out: bars 2 to 15 enter on bar 15, and every later one on its own bar.
WITH bars AS (
    SELECT ticker, date, gain, loss, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
    FROM $relative_strength
)
SELECT
    b.ticker, b.date, CAST(b.n AS INT) AS bar_no,
    CASE WHEN b.n >= 15 THEN
        100 * sum(e.gain * pow(13 / 14, b.n - greatest(e.n, 15)))
            / nullif(sum((e.gain + e.loss) * pow(13 / 14, b.n - greatest(e.n, 15))), 0)
    END AS smoothed_rsi
FROM bars b JOIN bars e ON e.ticker = b.ticker AND e.n <= b.n
GROUP BY b.ticker, b.date, b.n
