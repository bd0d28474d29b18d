SELECT
    ticker, last_bar, last_published,
    coalesce(last_bar + 1, $today - 730) AS price_start,
    coalesce(last_bar + 1, $today - 30) AS news_start,
    coalesce(CAST(last_published AS DATE), $today - 30) AS news_resume
FROM assets
LEFT JOIN (SELECT ticker, max(date) AS last_bar FROM prices GROUP BY ticker) USING (ticker)
LEFT JOIN (SELECT ticker, max(published) AS last_published FROM news GROUP BY ticker) USING (ticker)
