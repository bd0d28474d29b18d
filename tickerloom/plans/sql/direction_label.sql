SELECT
    ticker, date,
    lead(date) OVER history AS next_date,
    lead(close) OVER history AS next_close,
    CASE WHEN next_close > close THEN 1 ELSE 0 END AS target,
    close IS NOT NULL AND next_close IS NOT NULL AS outcome_known
FROM prices
WINDOW history AS (PARTITION BY ticker ORDER BY date)
