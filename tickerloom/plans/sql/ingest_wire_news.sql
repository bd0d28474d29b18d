WITH due AS (
    SELECT ticker, w.title, article_id, w.published, w.source, w.url
    FROM $match_news JOIN wire_articles w USING (article_id) JOIN $backfill_plan USING (ticker)
    WHERE w.title IS NOT NULL AND w.published >= news_resume
)
SELECT * FROM due ANTI JOIN news USING (ticker, title)
QUALIFY row_number() OVER (PARTITION BY ticker, title ORDER BY article_id) = 1
