-- uses: publication_times
SELECT r.revision_id, left(sha256('change set' || chr(10) || r.revision_id), 32) AS change_set_id,
       'AddRevisions' AS change_type, p.entity_identifier, p.entity_type,
       to_json({'DataSetArn': c.data_set_arn, 'RevisionArns': [r.revision_arn]})::VARCHAR AS details
FROM revisions r
JOIN products p ON p.product_id = r.product_id
JOIN dataset_catalog c ON c.dataset_name = r.dataset_name
WHERE r.finalized AND r.product_id NOT IN ('', 'blank') AND c.data_set_arn <> ''
  AND r.revision_id NOT IN (SELECT revision_id FROM publication_times)
