WITH counted AS (
    SELECT
        'prices' AS table_name, count(*) AS row_count,
        ['id', 'ticker', 'date', 'open', 'high', 'low', 'close', 'volume', 'created_at'] AS names,
        ['bigint', 'string', 'date', 'decimal(18,6)', 'decimal(18,6)', 'decimal(18,6)',
            'decimal(18,6)', 'decimal(28,6)', 'timestamp_ntz'] AS kinds,
        [count(id), count(ticker), count(date), count(open), count(high), count(low),
            count(close), count(volume), count(created_at)] AS filled
    FROM prices
    UNION ALL
    SELECT
        'news', count(*),
        ['id', 'ticker', 'published', 'title', 'source', 'url', 'created_at'],
        ['bigint', 'string', 'timestamp_ntz', 'string', 'string', 'string', 'timestamp_ntz'],
        [count(id), count(ticker), count(published), count(title), count(source), count(url),
            count(created_at)]
    FROM news
)
SELECT
    table_name, unnest(names) AS column_name,
    CAST(generate_subscripts(names, 1) AS INT) AS position,
    unnest(kinds) AS data_type, row_count, CAST(len(names) AS INT) AS column_count,
    row_count - unnest(filled) AS null_count
FROM counted
