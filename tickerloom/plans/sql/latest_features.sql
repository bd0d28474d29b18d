SELECT
    ticker, date, CAST($today - date AS INT) AS age_days,
    * EXCLUDE (ticker, date, target)
FROM $feature_table
QUALIFY date = max(date) OVER (PARTITION BY ticker)
