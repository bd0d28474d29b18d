-- One row per bar and indicator; the value is null where it is infinite.
SELECT ticker, date, period, feature, CASE WHEN isfinite(raw) THEN round(raw, 6) END AS value
FROM $drift_samples
UNPIVOT (raw FOR feature IN (
    daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change, macd, stochastic
))
