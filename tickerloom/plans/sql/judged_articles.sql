WITH lists AS (
    SELECT response_id, ticker, json_extract(TRY_CAST(body AS JSON), '$$.articles[*]') AS articles
    FROM $judged_replies
    WHERE reason IS NULL
),
elements AS (
    SELECT
        response_id, ticker, unnest(articles) AS article, generate_subscripts(articles, 1) AS place
    FROM lists
)
SELECT
    response_id, CAST(place - 1 AS INT) AS position, ticker,
    TRY_CAST(regexp_extract(
        article ->> '/publishedAt',
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z',
        1
    ) AS TIMESTAMP) AS published,
    article ->> '/title' AS title,
    article ->> '/source/name' AS source,
    article ->> '/url' AS url,
    CASE
        WHEN json_type(article, '/title') IS DISTINCT FROM 'VARCHAR' THEN 'bad_title'
        WHEN published IS NULL THEN 'bad_time'
        WHEN coalesce(json_type(article, '/source/name'), '') NOT IN ('VARCHAR', 'NULL')
            THEN 'bad_source'
        WHEN coalesce(json_type(article, '/url'), '') NOT IN ('VARCHAR', 'NULL') THEN 'bad_url'
    END AS reason
FROM elements
