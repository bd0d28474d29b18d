WITH samples AS (
    SELECT
        feature,
        list(value ORDER BY value) FILTER (period = 'baseline') AS old,
        list(value) FILTER (period = 'current') AS new
    FROM $drift_values
    WHERE value IS NOT NULL
    GROUP BY feature
    HAVING count(DISTINCT period) = 2
),
edged AS (
    SELECT *, [old[(k * len(old) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM samples
),
binned AS (
    SELECT
        feature, edges,
        [1 + len([e FOR e IN edges IF e < v]) FOR v IN old] AS old_bins,
        [1 + len([e FOR e IN edges IF e < v]) FOR v IN new] AS new_bins
    FROM edged
),
counted AS (
    SELECT
        feature, bin, edges[bin] AS upper_edge,
        len([b FOR b IN old_bins IF b = bin]) AS baseline_rows,
        len([b FOR b IN new_bins IF b = bin]) AS current_rows,
        greatest(baseline_rows / len(old_bins), 0.0001) AS old_share,
        greatest(current_rows / len(new_bins), 0.0001) AS new_share
    FROM (SELECT *, unnest(range(1, 11)) AS bin FROM binned)
)
SELECT
    feature, CAST(bin AS INT) AS bin, upper_edge, baseline_rows, current_rows,
    sum((new_share - old_share) * ln(new_share / old_share)) OVER (PARTITION BY feature) AS psi
FROM counted
