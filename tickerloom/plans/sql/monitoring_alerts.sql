WITH measured AS (
    SELECT DISTINCT 'stability_index' AS measure, feature AS subject, psi AS value, 0.25 AS most
    FROM $drift_psi
    UNION ALL
    SELECT 'error_rate', run_id, avg(CAST(NOT correct AS INT)), 0.5
    FROM $prediction_outcomes
    WHERE feature_date > $today - 30 AND actual IS NOT NULL
    GROUP BY run_id
    UNION ALL
    SELECT 'stale_share', asset_class, avg(CAST(ticker NOT IN (
        SELECT ticker FROM $complete_bars WHERE date > $today - 14
    ) AS INT)), 0.1
    FROM assets
    GROUP BY asset_class
)
SELECT measure, subject, value, CAST(most AS DOUBLE) AS threshold, value > threshold AS alert
FROM measured
