WITH sides AS (
    SELECT
        feature, value,
        CASE WHEN period = 'baseline' THEN value END AS old,
        CASE WHEN period = 'current' THEN value END AS new
    FROM $drift_values
),
gaps AS (
    SELECT
        *,
        count(old) OVER up_to / nullif(count(old) OVER whole, 0)
            - count(new) OVER up_to / nullif(count(new) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT
    feature, count(old) AS baseline_rows, count(new) AS current_rows,
    avg(old) AS baseline_mean, avg(new) AS current_mean,
    CASE WHEN min(old) < max(old) THEN (avg(new) - avg(old)) / stddev_samp(old) END AS mean_shift,
    max(abs(gap)) AS ks_distance
FROM (
    SELECT unnest(['daily_return', 'ma_7', 'ma_21', 'ma_ratio', 'rsi', 'volatility_7',
        'volume_change', 'macd', 'stochastic']) AS feature
)
LEFT JOIN gaps USING (feature)
GROUP BY feature
