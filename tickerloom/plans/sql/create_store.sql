WITH described AS (
    SELECT table_name, column_name, data_type, row_count FROM $table_profile
    UNION ALL
    SELECT
        'features', unnest(['id', 'ticker', 'date', 'target', 'created_at']),
        unnest(['bigint', 'string', 'date', 'int', 'timestamp_ntz']), 0
    UNION ALL
    SELECT
        'features',
        unnest(['daily_return', 'ma_7', 'ma_21', 'ma_ratio', 'rsi', 'volatility_7',
            'volume_change', 'sentiment_score', 'macd', 'stochastic']),
        'double', 0
)
SELECT
    table_name, column_name, data_type,
    column_name IN ('id', 'ticker', 'date', 'published', 'title') AS required,
    column_name IN ('ticker', 'date', 'title') AS in_key,
    row_count
FROM described
