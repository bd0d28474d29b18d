SELECT
    CAST(bin AS INT) AS bin, count(actual) AS judged,
    avg(p_up) AS mean_p_up, avg(actual) AS up_rate,
    avg(pow(p_up - actual, 2)) AS brier
FROM range(10) bins(bin)
LEFT JOIN (SELECT * FROM $prediction_outcomes WHERE actual IS NOT NULL)
    ON bin = least(floor(10 * p_up), 9)
GROUP BY bin
