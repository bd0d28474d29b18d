WITH newest AS (
    SELECT * FROM $normalize_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY arrival_id DESC) = 1
)
SELECT
    ticker, date, n.open, n.high, n.low, n.close, n.volume,
    CASE
        WHEN p.id IS NULL THEN 'inserted'
        WHEN [n.open, n.high, n.low, n.close, n.volume]
            IS DISTINCT FROM [p.open, p.high, p.low, p.close, p.volume] THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM newest n LEFT JOIN prices p USING (ticker, date)
UNION ALL
SELECT ticker, date, open, high, low, close, volume, 'unchanged'
FROM prices ANTI JOIN newest USING (ticker, date)
