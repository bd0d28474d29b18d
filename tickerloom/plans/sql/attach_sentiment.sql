SELECT
    ticker, date, close,
    coalesce(headlines, 0) AS headlines, coalesce(sentiment_score, 0) AS sentiment_score
FROM prices LEFT JOIN $daily_sentiment USING (ticker, date)
