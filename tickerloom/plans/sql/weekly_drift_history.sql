WITH dated AS $drift_values,
days AS (
    SELECT CAST(unnest(generate_series(min(date), $today, INTERVAL 1 DAY)) AS DATE)
        AS as_of
    FROM dated
),
sides AS (
    SELECT
        as_of, feature,
        CASE WHEN as_of - date >= 30 THEN value END AS old,
        CASE WHEN as_of - date < 30 THEN value END AS new
    FROM days JOIN dated ON date <= as_of
    WHERE isodow(as_of) = 5
)
SELECT
    as_of, feature, count(old) AS baseline_rows, count(new) AS current_rows,
    CASE WHEN min(old) < max(old) THEN (avg(new) - avg(old)) / stddev_samp(old) END AS mean_shift
FROM sides
GROUP BY as_of, feature
