WITH paired AS (
    SELECT
        *,
        lag(CASE WHEN close > 0 THEN close END IGNORE NULLS)
            OVER (PARTITION BY ticker ORDER BY date) AS last_close
    FROM (SELECT * REPLACE (CAST(close AS DECIMAL(28, 6)) AS close) FROM prices)
)
SELECT
    ticker, date,
    list_filter([
        CASE WHEN list_count([open, high, low, close, volume]) < 5 THEN 'missing_value' END,
        CASE WHEN least(open, high, low, close) <= 0 THEN 'price_not_positive' END,
        CASE WHEN volume <= 0 THEN 'no_volume' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN high >= low AND close NOT BETWEEN low AND high THEN 'close_outside_range' END,
        CASE
            WHEN close > 0 AND (5 * close >= 9 * last_close OR 5 * last_close >= 9 * close)
            THEN 'price_jump'
        END
    ], lambda problem: problem IS NOT NULL) AS problems
FROM paired
WHERE len(problems) > 0
