SELECT ticker, date, open, high, low, close, volume, false AS is_new FROM prices
UNION ALL
SELECT ticker, date, open, high, low, close, volume, true
FROM $normalize_bars
WHERE arrival_id IN (SELECT arrival_id FROM $price_load_outcomes WHERE outcome = 'inserted')
