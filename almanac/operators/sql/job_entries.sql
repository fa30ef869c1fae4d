-- Every entry of every job's batch that names an asset, repeats included.
SELECT job_id, revision_id, entry.bucket AS bucket, entry.object_key AS object_key
FROM (SELECT job_id, revision_id, unnest(assets) AS entry FROM import_jobs)
WHERE entry.bucket IS NOT NULL AND entry.object_key IS NOT NULL
