SELECT * FROM revisions
QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY created_at DESC, revision_id DESC) = 1
