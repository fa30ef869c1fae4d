-- uses: summarize_changes
WITH due AS (
    SELECT *, timezone('UTC', run_date + TIME '07:45:00') AS created_at
    FROM summarize_changes JOIN dataset_catalog USING (dataset_name) WHERE needs_revision
)
SELECT dataset_name,
       left(sha256(concat_ws(chr(10), 'revision', dataset_name, epoch_us(created_at))), 32) AS revision_id,
       data_set_arn || '/revisions/' || revision_id AS revision_arn,
       product_id, created_at, false AS finalized, NULL::VARCHAR AS comment
FROM due
