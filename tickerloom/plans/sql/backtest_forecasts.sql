WITH calls AS (
    SELECT ticker, feature_date AS date, arg_min(predicted, log_id) AS held
    FROM $prediction_outcomes GROUP BY ALL
), moves AS (
    SELECT ticker, date, close, lead(close) OVER (PARTITION BY ticker ORDER BY date) AS next_close
    FROM prices
), periods AS (
    SELECT
        ticker, date, held, CAST(next_close AS DOUBLE) / CAST(close AS DOUBLE) AS growth,
        product(CASE WHEN held = 1 THEN growth ELSE 1 END)
            OVER (PARTITION BY ticker ORDER BY date) AS wealth
    FROM calls JOIN moves USING (ticker, date)
    WHERE close > 0 AND next_close > 0
), falls AS (
    SELECT *, 1 - wealth / greatest(max(wealth) OVER (PARTITION BY ticker ORDER BY date), 1) AS fall
    FROM periods
)
SELECT
    ticker, count(*) AS periods, CAST(sum(held) AS BIGINT) AS held_periods,
    arg_max(wealth, date) - 1 AS strategy_return, product(growth) - 1 AS hold_return,
    max(fall) AS max_drawdown
FROM falls GROUP BY ticker
