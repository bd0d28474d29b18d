SELECT
    ticker, date,
    row_number() OVER (ORDER BY ticker, date) AS position,
    CAST(row_number() OVER (PARTITION BY ticker ORDER BY date) AS INT) AS bar_no,
    open, high, low, close, volume
FROM prices SEMI JOIN forecast_requests USING (ticker)
