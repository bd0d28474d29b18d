WITH ranges AS (
    SELECT
        ticker, date, close,
        CASE WHEN count(low) OVER last_14 = 14 THEN min(low) OVER last_14 END AS lowest,
        CASE WHEN count(high) OVER last_14 = 14 THEN max(high) OVER last_14 END AS highest
    FROM prices
    WINDOW last_14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
)
SELECT
    ticker, date, CAST(lowest AS DOUBLE) AS lowest_low, CAST(highest AS DOUBLE) AS highest_high,
    CASE
        WHEN highest = lowest THEN nullif(close - lowest, 0) * CAST('inf' AS DOUBLE)
        ELSE 100 * CAST(close - lowest AS DOUBLE) / CAST(highest - lowest AS DOUBLE)
    END AS stochastic
FROM ranges
