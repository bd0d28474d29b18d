SELECT
    ticker, date, arrival_id, open, high, low, close, volume,
    EXISTS (SELECT 1 FROM prices p WHERE p.ticker = b.ticker AND p.date > b.date) AS fills_gap
FROM $normalize_bars b
ANTI JOIN prices USING (ticker, date)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY arrival_id) = 1
