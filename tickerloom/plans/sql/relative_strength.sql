WITH moves AS (
    SELECT *, coalesce(close - lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) AS move
    FROM prices
)
SELECT
    ticker, date,
    CAST(greatest(move, 0) AS DOUBLE) AS gain,
    CAST(greatest(-move, 0) AS DOUBLE) AS loss,
    CASE WHEN count(*) OVER last_14 = 14 THEN
        100 * CAST(sum(greatest(move, 0)) OVER last_14 AS DOUBLE)
            / nullif(CAST(sum(abs(move)) OVER last_14 AS DOUBLE), 0)
    END AS rsi
FROM moves
WINDOW last_14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
