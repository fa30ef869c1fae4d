-- uses: select_revision_assets
SELECT dataset_name, job_num, count(*) OVER (PARTITION BY dataset_name) AS total_jobs, bucket,
       count(*) AS n_assets, list(object_key ORDER BY object_key) AS object_keys
FROM (SELECT *, (row_number() OVER (PARTITION BY dataset_name ORDER BY object_key) - 1) // 100 + 1 AS job_num
      FROM (SELECT DISTINCT dataset_name, bucket, object_key FROM select_revision_assets))
GROUP BY dataset_name, job_num, bucket
