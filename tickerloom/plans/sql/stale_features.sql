SELECT
    ticker, date, earlier.target AS stored_target, fresh.target AS fresh_target,
    earlier.sentiment_score AS stored_sentiment, fresh.sentiment_score AS fresh_sentiment
FROM $earlier_feature_table earlier JOIN $feature_table fresh USING (ticker, date)
WHERE stored_target <> fresh_target OR abs(stored_sentiment - fresh_sentiment) > 1e-12
