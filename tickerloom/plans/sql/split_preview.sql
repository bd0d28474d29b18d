WITH placed AS (
    SELECT
        split, ticker, date, close, target,
        row_number() OVER (PARTITION BY split ORDER BY date, ticker) AS from_start,
        row_number() OVER (PARTITION BY split ORDER BY date DESC, ticker DESC) AS from_end
    FROM $chronological_split JOIN prices USING (ticker, date)
)
SELECT
    split, CAST(row_number() OVER (PARTITION BY split ORDER BY date, ticker) AS INT) AS position,
    ticker, date, close, target
FROM placed
WHERE CASE split WHEN 'train' THEN from_end ELSE from_start END <= 5
