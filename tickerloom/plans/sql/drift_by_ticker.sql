SELECT
    ticker, feature, count(old) AS baseline_rows, count(new) AS current_rows,
    avg(old) AS baseline_mean, avg(new) AS current_mean,
    CASE WHEN min(old) < max(old) THEN (avg(new) - avg(old)) / stddev_samp(old) END AS mean_shift
FROM (
    SELECT
        ticker, feature,
        CASE WHEN period = 'baseline' THEN value END AS old,
        CASE WHEN period = 'current' THEN value END AS new
    FROM $drift_values
)
GROUP BY ticker, feature
HAVING count(old) > 0 AND count(new) > 0
