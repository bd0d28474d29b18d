SELECT
    title, sentiment, min(CASE WHEN created_at < $earlier_load THEN 1 ELSE 2 END) AS run_no
FROM $scored_news
GROUP BY title, sentiment
