WITH feature_rows AS (
    SELECT ticker, date, target FROM $complete_bars JOIN $direction_label USING (ticker, date)
),
calendar AS (SELECT list(DISTINCT date ORDER BY date) AS dates FROM feature_rows),
cutoff AS (SELECT dates[len(dates) * 4 // 5 + 1] AS cutoff_date FROM calendar)
SELECT
    ticker, date, CASE WHEN date <= cutoff_date THEN 'train' ELSE 'test' END AS split,
    cutoff_date, target
FROM (SELECT *, (SELECT cutoff_date FROM cutoff) AS cutoff_date FROM feature_rows)
