SELECT
    ticker, date, daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change,
    coalesce(sentiment_score, 0) AS sentiment_score, macd, stochastic, target
FROM $complete_bars
JOIN $direction_label USING (ticker, date)
LEFT JOIN $daily_sentiment USING (ticker, date)
