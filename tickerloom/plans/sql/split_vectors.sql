SELECT
    ticker, date, split, sentiment_score, f.target,
    [daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change, sentiment_score,
        macd, stochastic] AS features,
    len(list_filter(features, lambda value: isinf(value))) AS infinite_cells
FROM $feature_table f JOIN $chronological_split USING (ticker, date)
