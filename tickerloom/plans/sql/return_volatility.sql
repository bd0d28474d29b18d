SELECT
    ticker, date,
    CASE WHEN count(r) OVER last_7 = 7 THEN stddev_samp(r) OVER last_7 END AS volatility_7
FROM (
    SELECT ticker, date, CASE WHEN isfinite(daily_return) THEN daily_return END AS r
    FROM $percent_changes
)
WINDOW last_7 AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING)
