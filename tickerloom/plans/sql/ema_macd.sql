WITH bars AS (
    SELECT
        ticker, date, CAST(close AS DOUBLE) AS close,
        row_number() OVER (PARTITION BY ticker ORDER BY date) AS n
    FROM prices
)
SELECT
    b.ticker, b.date,
    sum(e.close * pow(11 / 13, b.n - e.n)) / sum(pow(11 / 13, b.n - e.n)) AS ema_12,
    sum(e.close * pow(25 / 27, b.n - e.n)) / sum(pow(25 / 27, b.n - e.n)) AS ema_26,
    ema_12 - ema_26 AS macd
FROM bars b LEFT JOIN (SELECT * FROM bars WHERE close IS NOT NULL) e
    ON e.ticker = b.ticker AND e.n <= b.n
GROUP BY b.ticker, b.date
