SELECT fresh.*, earlier.target IS NULL AS is_new
FROM $feature_table fresh LEFT JOIN $earlier_feature_table earlier USING (ticker, date)
