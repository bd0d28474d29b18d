SELECT DISTINCT * FROM prediction_log
WHERE CASE WHEN isnan(p_up) THEN false ELSE p_up BETWEEN 0 AND 1 END
