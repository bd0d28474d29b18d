WITH covered AS (
    SELECT
        ticker, count(*) AS feature_rows, count(*) FILTER (sentiment_score = 0) AS zero_rows,
        count(*) FILTER (headlines = 0) AS no_news_rows, sum(headlines) AS used
    FROM $complete_bars JOIN $attach_sentiment USING (ticker, date)
    GROUP BY ticker
)
SELECT
    ticker, feature_rows, zero_rows, 100 * zero_rows / feature_rows AS zero_percent, no_news_rows,
    CAST((SELECT count(*) FROM news WHERE news.ticker = covered.ticker) - used AS BIGINT)
        AS unused_headlines
FROM covered
