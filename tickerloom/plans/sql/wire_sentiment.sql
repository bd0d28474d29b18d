WITH firsts AS (
    SELECT * FROM $match_news
    WHERE title IS NOT NULL AND published IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, title ORDER BY article_id) = 1
)
SELECT
    ticker, CAST(published AS DATE) AS date,
    count(*) AS headlines, avg(sentiment) AS sentiment_score
FROM firsts JOIN $title_sentiment USING (title)
GROUP BY ALL
