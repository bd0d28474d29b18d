SELECT ticker, title, published, source, url, false AS is_new FROM news
UNION ALL
SELECT ticker, title, published, source, url, true
FROM $flatten_articles SEMI JOIN assets USING (ticker) ANTI JOIN news USING (ticker, title)
QUALIFY row_number() OVER (PARTITION BY ticker, title ORDER BY response_id, position) = 1
