WITH fates AS (
    SELECT
        ticker,
        CASE
            WHEN reason IS NOT NULL THEN 'rejected'
            WHEN ticker NOT IN (SELECT ticker FROM assets) THEN 'untracked'
            WHEN news.id IS NOT NULL THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY ticker, title, reason) > 1 THEN 'repeated'
            ELSE 'inserted'
        END AS fate
    FROM $judged_articles LEFT JOIN news USING (ticker, title)
),
replies AS (
    SELECT ticker, count(*) AS replies, count(reason) AS failed_replies
    FROM $judged_replies GROUP BY ticker
)
SELECT
    ticker, replies, failed_replies, count(fate) AS articles,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'untracked') AS untracked,
    count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'inserted') AS inserted
FROM replies LEFT JOIN fates USING (ticker)
GROUP BY ticker, replies, failed_replies
