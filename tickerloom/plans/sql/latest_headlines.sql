SELECT
    ticker,
    CAST(row_number() OVER (PARTITION BY ticker ORDER BY published DESC, title) AS INT) AS position,
    published, title, source, url
FROM news
QUALIFY position <= 100
