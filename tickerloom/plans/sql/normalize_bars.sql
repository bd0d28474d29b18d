WITH typed AS (
    SELECT DISTINCT
        arrival_id, ticker, date,
        TRY_CAST(CAST(open AS VARCHAR) AS DECIMAL(18, 6)) AS stored_open,
        TRY_CAST(CAST(high AS VARCHAR) AS DECIMAL(18, 6)) AS stored_high,
        TRY_CAST(CAST(low AS VARCHAR) AS DECIMAL(18, 6)) AS stored_low,
        TRY_CAST(CAST(close AS VARCHAR) AS DECIMAL(18, 6)) AS stored_close,
        CAST(volume AS DECIMAL(28, 6)) AS volume,
        list_count([open, high, low, close]) AS landed_values
    FROM vendor_bars
    WHERE ticker IS NOT NULL AND date IS NOT NULL
)
SELECT
    arrival_id, ticker, date,
    stored_open AS open, stored_high AS high, stored_low AS low, stored_close AS close, volume,
    CAST(landed_values - list_count([stored_open, stored_high, stored_low, stored_close]) AS INT)
        AS lost_values
FROM typed
