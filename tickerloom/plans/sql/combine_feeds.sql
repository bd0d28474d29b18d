WITH first_rows AS (
    SELECT * FROM $normalize_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY arrival_id) = 1
),
first_lines AS (
    SELECT * FROM $read_bar_downloads
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY download_id, line_no) = 1
)
SELECT
    ticker, date, CASE WHEN line_no IS NULL THEN 'rows' ELSE 'both' END AS feeds,
    r.open, r.high, r.low, r.close, r.volume, l.close - r.close AS close_difference
FROM first_rows r LEFT JOIN first_lines l USING (ticker, date)
UNION ALL
SELECT ticker, date, 'files', open, high, low, close, volume, NULL
FROM first_lines ANTI JOIN first_rows USING (ticker, date)
