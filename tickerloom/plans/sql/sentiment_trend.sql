WITH scored AS $scored_news
SELECT
    d.ticker, d.date,
    count(*) FILTER (d.date - s.date < 7) AS headlines_7,
    avg(s.sentiment) FILTER (d.date - s.date < 7) AS sentiment_7,
    avg(s.sentiment) FILTER (d.date - s.date >= 7) AS previous_7
FROM (SELECT DISTINCT ticker, date FROM scored) d
JOIN scored s ON s.ticker = d.ticker AND s.date BETWEEN d.date - 13 AND d.date
GROUP BY d.ticker, d.date
