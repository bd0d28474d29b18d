WITH articles AS (
    SELECT DISTINCT article_id, published, title, concat_ws(' ', title, description) AS text
    FROM wire_articles WHERE lang = 'en'
),
article_words AS (
    SELECT DISTINCT article_id, lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS word
    FROM articles
),
phrase_words AS (
    SELECT ticker, word, count(*) OVER (PARTITION BY ticker) AS needed
    FROM (
        SELECT DISTINCT ticker, lower(unnest(regexp_extract_all(search_terms, '[\pL\pN]+'))) AS word
        FROM assets
    )
),
matches AS (
    SELECT article_id, ticker
    FROM article_words JOIN phrase_words USING (word)
    GROUP BY article_id, ticker, needed
    HAVING count(*) = needed
)
SELECT article_id, ticker, published, title FROM matches JOIN articles USING (article_id)
