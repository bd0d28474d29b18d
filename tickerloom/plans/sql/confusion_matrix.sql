SELECT actual, predicted, count(log_id) AS predictions
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN $prediction_outcomes USING (actual, predicted)
GROUP BY actual, predicted
