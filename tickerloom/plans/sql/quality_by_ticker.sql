SELECT
    ticker, asset_class, count(*) AS judged, avg(CAST(correct AS INT)) AS accuracy,
    greatest(sum(actual), sum(1 - actual)) / count(*) AS majority_share,
    count(*) FILTER (correct) > greatest(sum(actual), sum(1 - actual)) AS beats_majority,
    2 * sum(actual * predicted) / greatest(sum(actual + predicted), 1) AS f1
FROM $prediction_outcomes LEFT JOIN assets USING (ticker)
WHERE actual IS NOT NULL
GROUP BY ticker, asset_class
