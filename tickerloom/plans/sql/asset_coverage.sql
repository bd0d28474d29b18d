WITH bars AS (
    SELECT ticker, count(*) AS n, min(date) AS first_bar, max(date) AS last_bar
    FROM prices GROUP BY ticker
),
headlines AS (
    SELECT
        ticker, count(*) AS n, min(published) AS first_published, max(published) AS last_published
    FROM news GROUP BY ticker
)
SELECT
    ticker, asset_class IS NOT NULL AS tracked, asset_class, search_terms,
    coalesce(bars.n, 0) AS bars, first_bar, last_bar,
    coalesce(headlines.n, 0) AS headlines, first_published, last_published
FROM assets FULL JOIN bars USING (ticker) FULL JOIN headlines USING (ticker)
