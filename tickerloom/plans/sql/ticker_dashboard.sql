WITH last_bars AS (
    SELECT ticker, date, close, daily_return, ma_ratio, rsi, macd
    FROM prices JOIN $technical_features USING (ticker, date)
    QUALIFY date = max(date) OVER (PARTITION BY ticker)
),
last_weeks AS (
    SELECT b.ticker, count(*) AS headlines, avg(sentiment) AS sentiment
    FROM last_bars b JOIN $scored_news n ON n.ticker = b.ticker AND b.date - n.date BETWEEN 0 AND 6
    GROUP BY b.ticker
),
last_verdicts AS (
    SELECT ticker, direction, confidence FROM $direction_confidence
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY feature_date DESC, log_id DESC) = 1
)
SELECT
    ticker, asset_class, date, close, daily_return, ma_ratio, rsi, macd,
    coalesce(headlines, 0) AS headlines_7, coalesce(sentiment, 0) AS sentiment_7,
    direction, confidence
FROM assets
LEFT JOIN last_bars USING (ticker)
LEFT JOIN last_weeks USING (ticker)
LEFT JOIN last_verdicts USING (ticker)
