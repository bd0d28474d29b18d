WITH means AS (
    SELECT
        ticker, date,
        CASE WHEN count(close) OVER last_7 = 7 THEN avg(close) OVER last_7 END AS ma_7,
        CASE WHEN count(close) OVER last_21 = 21 THEN avg(close) OVER last_21 END AS ma_21
    FROM prices
    WINDOW
        last_7 AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING),
        last_21 AS (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING)
)
SELECT
    *,
    CASE WHEN ma_21 = 0 THEN nullif(ma_7, 0) * CAST('inf' AS DOUBLE) ELSE ma_7 / ma_21 END
        AS ma_ratio
FROM means
