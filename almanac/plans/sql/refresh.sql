-- uses: compared_payloads, validate_catalog, product_outcomes
WITH runs AS (
    SELECT dataset_name, run_date, count(*) AS assets, count(*) FILTER (has_changes) AS changed,
           bool_or(change_type = 'failed') AS any_failed,
           bool_or(is_unsafe) OR count(DISTINCT object_key) < count(*) AS any_bad_key
    FROM compared_payloads GROUP BY dataset_name, run_date
), clashing AS (
    SELECT DISTINCT dataset_name, true AS is_clashing
    FROM compared_payloads JOIN runs USING (dataset_name) WHERE NOT any_failed AND NOT any_bad_key
    QUALIFY count(DISTINCT content) OVER (PARTITION BY bucket, object_key) > 1
), judged AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'invalid_config'
                   WHEN assets IS NULL OR any_failed THEN 'fetch_failed'
                   WHEN any_bad_key OR is_clashing THEN 'store_failed'
                   WHEN changed = 0 THEN 'up_to_date'
                   ELSE product_outcome END AS outcome,
           outcome = product_outcome AS is_revised
    FROM validate_catalog JOIN product_outcomes USING (dataset_name)
    LEFT JOIN runs USING (dataset_name) LEFT JOIN clashing USING (dataset_name)
)
SELECT dataset_name, outcome, CASE WHEN outcome IN ('up_to_date', 'published') THEN 200 END AS status_code,
       if(is_revised, changed, 0) AS n_written, if(is_revised, assets, 0) AS n_assets,
       (n_assets + 99) // 100 AS n_jobs,
       CASE WHEN is_revised THEN 'Revision Updates v' || run_date END AS comment
FROM judged
