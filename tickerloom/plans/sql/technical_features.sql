SELECT
    ticker, date,
    daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change, macd, stochastic
FROM $percent_changes
JOIN $moving_averages USING (ticker, date)
JOIN $relative_strength USING (ticker, date)
JOIN $return_volatility USING (ticker, date)
JOIN $ema_macd USING (ticker, date)
JOIN $stochastic_oscillator USING (ticker, date)
