SELECT * FROM (
    SELECT *, 1 AS run_no FROM $earlier_feature_table
    UNION ALL
    SELECT *, 2 FROM $feature_table
)
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY run_no) = 1
