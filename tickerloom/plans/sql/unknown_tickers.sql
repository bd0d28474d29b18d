SELECT
    ticker, count(DISTINCT request_id) AS requests,
    min(requested_at) AS first_requested, max(requested_at) AS last_requested,
    CASE WHEN ticker IN (SELECT ticker FROM prices) THEN 'incomplete_history' ELSE 'no_bars' END
        AS reason
FROM forecast_requests ANTI JOIN $complete_bars USING (ticker)
WHERE ticker IS NOT NULL
GROUP BY ticker
