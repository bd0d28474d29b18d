WITH bars AS (
    SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
    FROM prices
)
SELECT b.ticker, b.date, b.horizon, f.date AS future_date, CAST(f.close > b.close AS INT) AS target
FROM (SELECT *, unnest([1, 7, 21]) AS horizon FROM bars) b
LEFT JOIN bars f ON f.ticker = b.ticker AND f.n = b.n + b.horizon
