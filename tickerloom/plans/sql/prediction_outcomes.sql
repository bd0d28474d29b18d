SELECT
    run_id, p.ticker, feature_date, log_id, p_up,
    CAST(p_up > 0.5 AS INT) AS predicted,
    CASE WHEN outcome_known THEN target END AS actual,
    predicted = actual AS correct
FROM $valid_predictions p
LEFT JOIN $direction_label d ON d.ticker = p.ticker AND d.date = feature_date
QUALIFY row_number() OVER (PARTITION BY run_id, p.ticker, feature_date ORDER BY log_id) = 1
