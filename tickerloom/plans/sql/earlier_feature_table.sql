-- The feature table as the earlier load would have built it.
WITH prices AS (SELECT * FROM prices WHERE created_at < $earlier_load),
news AS (SELECT * FROM news WHERE created_at < $earlier_load)
SELECT * FROM $feature_table
