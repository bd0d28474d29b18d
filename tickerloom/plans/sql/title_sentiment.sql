-- The signed score of every title of the stored news and of the wire.
WITH titles AS (SELECT title FROM news UNION SELECT title FROM wire_articles),
nets AS (
    SELECT title, sum(weight) AS net
    FROM (
        SELECT title, lower(unnest(regexp_extract_all(left(title, 512), '[\pL\pN]+'))) AS word
        FROM titles
    )
    JOIN sentiment_lexicon USING (word)
    GROUP BY title
)
SELECT title, CAST(greatest(least(coalesce(net, 0), 8), -8) AS DOUBLE) / 8 AS sentiment
FROM titles LEFT JOIN nets USING (title)
