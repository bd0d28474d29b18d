SELECT
    CAST(date_trunc('week', feature_date) AS DATE) AS week_start,
    count(actual) AS judged,
    count(*) - count(actual) AS pending,
    avg(actual) AS up_rate,
    avg(predicted) FILTER (actual IS NOT NULL) AS predicted_up_rate,
    avg(CAST(correct AS INT)) AS accuracy,
    sum(actual * predicted) / greatest(sum(predicted) FILTER (actual IS NOT NULL), 1)
        AS "precision",
    sum(actual * predicted) / greatest(sum(actual), 1) AS recall,
    2 * sum(actual * predicted) / greatest(sum(actual + predicted), 1) AS f1
FROM $prediction_outcomes
GROUP BY week_start
