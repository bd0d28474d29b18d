SELECT
    id, ticker, length(title) > 512 AS truncated,
    CASE WHEN sentiment > 0 THEN 'positive' WHEN sentiment < 0 THEN 'negative' ELSE 'neutral' END
        AS label,
    abs(sentiment) AS score, sentiment
FROM $scored_news
