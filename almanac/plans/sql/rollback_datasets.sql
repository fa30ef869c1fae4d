-- uses: published_assets_as_of, rebuild_snapshots, valid_datasets, product_outcomes
WITH current_sets AS (
    SELECT dataset_name, list_sort(list(DISTINCT [bucket, object_key, etag])) AS current_set
    FROM (SELECT * FROM revisions WHERE finalized
          QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY created_at DESC, revision_id DESC) = 1)
    JOIN revision_assets USING (revision_id) GROUP BY dataset_name
), targets AS (
    SELECT dataset_name, revision_id AS target_revision_id, count(*) AS n_assets,
           list_sort(list([bucket, object_key, t.etag])) AS target_set, bool_or(origin = 'lost') AS any_lost,
           bool_or(len(list_filter(
               string_split(object_key, '/'),
               lambda segment: segment IN ('', '.', '..') OR strlen(segment) > 255 OR contains(segment, chr(0))
           )) > 0) AS any_unsafe,
           count(*) FILTER (md5(s.content) IS DISTINCT FROM b.md5) AS n_changed
    FROM published_assets_as_of t JOIN rebuild_snapshots b USING (revision_id, bucket, object_key)
    LEFT JOIN stored_objects s USING (bucket, object_key)
    WHERE dataset_name IN (SELECT dataset_name FROM valid_datasets)
    GROUP BY dataset_name, revision_id
)
SELECT dataset_name, target_revision_id,
       CASE WHEN target_set = current_set THEN 'up_to_date' WHEN any_lost THEN 'bytes_lost'
            WHEN any_unsafe THEN 'store_failed' ELSE product_outcome END AS outcome,
       n_assets, if(outcome = product_outcome, n_changed, 0) AS n_written
FROM targets JOIN product_outcomes USING (dataset_name) LEFT JOIN current_sets USING (dataset_name)
