SELECT
    ticker, date, split, features, target,
    CASE
        WHEN split = 'train' AND target = 1
            THEN sum(1 - target) OVER side / nullif(sum(target) OVER side, 0)
        ELSE 1
    END AS weight
FROM $split_vectors
WHERE split = 'test' OR infinite_cells = 0
WINDOW side AS (PARTITION BY split)
