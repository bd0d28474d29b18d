SELECT
    a.arrival_id, a.ticker, a.date, a.deliveries,
    CASE
        WHEN a.ticker IS NULL OR a.date IS NULL THEN 'missing_key'
        WHEN c.ticker IS NULL THEN 'untracked'
        WHEN a.date > $today THEN 'future'
        WHEN p.id IS NOT NULL THEN 'already_stored'
        WHEN a.date < c.price_start THEN 'before_start'
        WHEN a.arrival_id > min(a.arrival_id) OVER (PARTITION BY a.ticker, a.date) THEN 'repeated'
        ELSE 'inserted'
    END AS outcome
FROM (SELECT arrival_id, ticker, date, count(*) AS deliveries FROM vendor_bars GROUP BY ALL) a
LEFT JOIN $backfill_plan c ON c.ticker = a.ticker
LEFT JOIN prices p ON p.ticker = a.ticker AND p.date = a.date
