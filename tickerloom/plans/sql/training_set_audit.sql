SELECT
    side AS split, count(date) AS row_count, min(date) AS first_date, max(date) AS last_date,
    count(*) FILTER (target = 1) AS up_rows, count(*) FILTER (target = 0) AS down_rows,
    up_rows / nullif(row_count, 0) AS up_share, down_rows / nullif(up_rows, 0) AS class_weight,
    CAST(coalesce(sum(v.infinite_cells), 0) AS BIGINT) AS infinite_cells,
    count(*) FILTER (sentiment_score = 0) AS zero_sentiment_rows,
    100 * zero_sentiment_rows / nullif(row_count, 0) AS zero_sentiment_percent
FROM (SELECT unnest(['train', 'test', 'all']) AS side)
LEFT JOIN $split_vectors v ON side IN (v.split, 'all')
GROUP BY side
