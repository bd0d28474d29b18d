SELECT
    log_id, ticker, feature_date,
    CASE WHEN p_up > 0.5 THEN 'up' ELSE 'down' END AS direction,
    CAST(printf('%.4f', greatest(p_up, 1 - p_up)) AS DOUBLE) AS confidence,
    CAST(logged_at AS DATE) + 1 AS prediction_date
FROM $valid_predictions
