SELECT response_id, position, ticker, reason FROM $judged_articles WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, -1, ticker, reason FROM $judged_replies WHERE reason IS NOT NULL
