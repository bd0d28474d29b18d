WITH credited AS (
    SELECT p.ticker, p.date, n.date AS news_date, n.sentiment
    FROM $scored_news n ASOF JOIN prices p ON n.ticker = p.ticker AND n.date <= p.date
)
SELECT
    ticker, date, count(news_date) AS headlines, count(*) FILTER (news_date < date) AS carried_over,
    coalesce(avg(sentiment), 0) AS sentiment_score
FROM prices LEFT JOIN credited USING (ticker, date)
GROUP BY ticker, date
