WITH flat AS (
    SELECT
        run_id, experiment, created_at,
        [p.value FOR p IN params IF p.name = 'n_estimators'][-1] AS n_estimators,
        [p.value FOR p IN params IF p.name = 'max_depth'][-1] AS max_depth,
        [p.value FOR p IN params IF p.name = 'learning_rate'][-1] AS learning_rate,
        nullif([m.value FOR m IN metrics IF m.name = 'accuracy'][-1], 'nan') AS accuracy,
        nullif([m.value FOR m IN metrics IF m.name = 'precision'][-1], 'nan') AS "precision",
        nullif([m.value FOR m IN metrics IF m.name = 'recall'][-1], 'nan') AS recall,
        nullif([m.value FOR m IN metrics IF m.name = 'f1'][-1], 'nan') AS f1
    FROM training_runs
)
SELECT
    *,
    CASE WHEN f1 IS NOT NULL THEN CAST(1 + (
        SELECT count(*) FROM flat other
        WHERE other.experiment = flat.experiment AND other.f1 > flat.f1
    ) AS INT) END AS f1_rank,
    row_number() OVER (PARTITION BY experiment ORDER BY created_at DESC, run_id DESC) = 1
        AS is_latest
FROM flat
