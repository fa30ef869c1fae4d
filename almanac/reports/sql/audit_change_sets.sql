WITH accepted AS (
    SELECT DISTINCT *, CASE WHEN json_valid(details) THEN details END AS body FROM change_sets WHERE change_set_id <> ''
)
SELECT c.revision_id, change_set_id, requested_at,
       CASE WHEN r.revision_id IS NULL THEN 'unknown_revision'
            WHEN finalized IS NOT TRUE THEN 'not_finalized'
            WHEN change_type IS DISTINCT FROM 'AddRevisions' THEN 'wrong_type'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id
                             AND p.entity_identifier = c.entity_identifier AND p.entity_type = c.entity_type)
                THEN 'wrong_entity'
            WHEN json_type(body, '$.DataSetArn') IS DISTINCT FROM 'VARCHAR'
              OR json_type(body, '$.RevisionArns') IS DISTINCT FROM 'ARRAY' THEN 'bad_details'
            WHEN json_array_length(body, '$.RevisionArns') <> 1 OR json_type(body, '$.RevisionArns[0]') <> 'VARCHAR'
              OR json_extract_string(body, '$.RevisionArns[0]') <> revision_arn THEN 'wrong_revision'
            WHEN NOT starts_with(revision_arn, json_extract_string(body, '$.DataSetArn') || '/revisions/')
                THEN 'wrong_dataset'
            WHEN rank() OVER (PARTITION BY c.revision_id ORDER BY requested_at, change_set_id) > 1 THEN 'duplicate'
            ELSE 'ok' END AS verdict
FROM accepted c LEFT JOIN revisions r ON r.revision_id = c.revision_id
