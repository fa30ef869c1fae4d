-- uses: compared_payloads
SELECT dataset_name, run_date, count(*) AS n_assets,
       count(*) FILTER (has_changes) AS n_changed,
       count(*) FILTER (change_type = 'failed') AS n_failed,
       coalesce(sum(size) FILTER (has_changes), 0)::BIGINT AS changed_bytes,
       n_changed > 0 AND n_failed = 0 AS needs_revision
FROM compared_payloads
GROUP BY dataset_name, run_date
