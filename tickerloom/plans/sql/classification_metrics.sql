SELECT
    run_id,
    count(*) FILTER (predicted = 1 AND actual = 1) AS tp,
    count(*) FILTER (predicted = 1 AND actual = 0) AS fp,
    count(*) FILTER (predicted = 0 AND actual = 1) AS fn,
    count(*) FILTER (predicted = 0 AND actual = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM $prediction_outcomes
WHERE actual IS NOT NULL
GROUP BY run_id
