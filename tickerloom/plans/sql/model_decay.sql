SELECT
    run_id, CAST(floor((feature_date - CAST(created_at AS DATE)) / 7) AS INT) AS age_weeks,
    count(*) AS judged, avg(CAST(correct AS INT)) AS live_accuracy,
    accuracy AS holdout_accuracy, accuracy - live_accuracy AS decay
FROM $prediction_outcomes JOIN $experiment_runs USING (run_id)
WHERE actual IS NOT NULL
GROUP BY run_id, age_weeks, accuracy
