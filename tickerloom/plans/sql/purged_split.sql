SELECT
    ticker, date, next_date,
    CASE
        WHEN next_close IS NULL THEN 'unlabeled'
        WHEN date > cutoff_date THEN 'test'
        WHEN next_date > cutoff_date THEN 'purged'
        ELSE 'train'
    END AS split,
    CASE WHEN outcome_known THEN s.target END AS target
FROM $chronological_split s JOIN $direction_label USING (ticker, date)
