WITH filled AS (
    SELECT
        ticker, date,
        CAST(last_value(close IGNORE NULLS) OVER history AS DOUBLE) AS close,
        CAST(last_value(volume IGNORE NULLS) OVER history AS DOUBLE) AS volume
    FROM prices
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
),
paired AS (
    SELECT *, lag(close) OVER history AS last_close, lag(volume) OVER history AS last_volume
    FROM filled
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT
    ticker, date,
    CASE
        WHEN last_close = 0 THEN nullif(close, 0) * CAST('inf' AS DOUBLE)
        ELSE close / last_close - 1
    END AS daily_return,
    CASE
        WHEN last_volume = 0 THEN nullif(volume, 0) * CAST('inf' AS DOUBLE)
        ELSE volume / last_volume - 1
    END AS volume_change
FROM paired
