WITH known AS (
    SELECT f.* FROM $feature_table f JOIN $direction_label USING (ticker, date) WHERE outcome_known
),
pairs AS (
    SELECT date, target, feature, round(raw, 6) AS value
    FROM known
    UNPIVOT (raw FOR feature IN (
        daily_return, ma_7, ma_21, ma_ratio, rsi, volatility_7, volume_change, sentiment_score,
        macd, stochastic
    ))
    WHERE isfinite(raw)
)
SELECT
    CAST(date_trunc('month', date) AS DATE) AS month_start, feature, count(*) AS row_count,
    avg(target) AS up_rate,
    CASE WHEN min(value) < max(value) AND min(target) < max(target) THEN corr(value, target) END
        AS correlation
FROM pairs
GROUP BY month_start, feature
