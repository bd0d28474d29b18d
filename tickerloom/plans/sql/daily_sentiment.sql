SELECT ticker, date, count(*) AS headlines, avg(sentiment) AS sentiment_score
FROM $scored_news
GROUP BY ticker, date
