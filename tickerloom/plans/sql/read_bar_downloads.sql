WITH files AS (
    SELECT DISTINCT download_id, ticker, regexp_split_to_array(body, '\r?\n') AS lines
    FROM bar_downloads
),
numbered AS (
    SELECT
        download_id, ticker, string_split(lines[1], ',') AS header,
        unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
),
judged AS (
    SELECT
        *,
        string_split(line, ',') AS cells,
        CASE
            WHEN NOT list_has_all(header, ['Open', 'High', 'Low', 'Close', 'Volume'])
                THEN 'bad_header'
            WHEN len(cells) <> len(header) THEN 'bad_line'
            WHEN NOT regexp_full_match(cells[1], '\d{4}-\d\d-\d\d')
                OR TRY_CAST(cells[1] AS DATE) IS NULL THEN 'bad_date'
            ELSE 'ok'
        END AS status
    FROM numbered
    WHERE line_no > 1 AND line <> '' AND split_part(line, ',', 1) NOT IN ('Ticker', 'Date')
),
screened AS (
    SELECT
        *,
        list_transform(cells, lambda cell: CASE
            WHEN status = 'ok' AND regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN cell
        END) AS numbers
    FROM judged
)
SELECT
    download_id, CAST(line_no AS INT) AS line_no, ticker, status,
    CASE WHEN status = 'ok' THEN TRY_CAST(cells[1] AS DATE) END AS date,
    TRY_CAST(numbers[list_position(header, 'Open')] AS DECIMAL(18, 6)) AS open,
    TRY_CAST(numbers[list_position(header, 'High')] AS DECIMAL(18, 6)) AS high,
    TRY_CAST(numbers[list_position(header, 'Low')] AS DECIMAL(18, 6)) AS low,
    TRY_CAST(numbers[list_position(header, 'Close')] AS DECIMAL(18, 6)) AS close,
    TRY_CAST(numbers[list_position(header, 'Volume')] AS DECIMAL(28, 6)) AS volume
FROM screened
