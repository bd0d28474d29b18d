SELECT DISTINCT
    response_id, ticker, body,
    CASE
        WHEN body IS NULL THEN 'no_reply'
        WHEN NOT json_valid(body) THEN 'bad_json'
        WHEN json_type(TRY_CAST(body AS JSON)) <> 'OBJECT' THEN 'bad_json'
        WHEN json_type(TRY_CAST(body AS JSON), '/articles') IS DISTINCT FROM 'ARRAY'
            THEN 'no_articles'
    END AS reason
FROM news_responses
