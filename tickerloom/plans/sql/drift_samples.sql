SELECT
    ticker, date,
    CASE WHEN date > $today - 30 THEN 'current' ELSE 'baseline' END AS period,
    * EXCLUDE (ticker, date)
FROM $complete_bars
