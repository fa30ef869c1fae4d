WITH accepted AS (
    SELECT *, dense_rank() OVER (ORDER BY edited_at, edit_id) AS step
    FROM catalog_edits
    WHERE action IN ('set', 'delete') AND coalesce(len(list_filter(settings, lambda entry:
        coalesce(entry.name, '') NOT IN ('bucket', 'data_set_arn', 'product_id', 'product_name', 'region'))), 0) = 0
), history AS (
    -- A catalog row is the edit before all others.
    SELECT dataset_name, 0 AS step, NULL::BIGINT AS edit_id, 'set' AS action,
           [{'name': 'bucket', 'value': bucket}, {'name': 'data_set_arn', 'value': data_set_arn},
            {'name': 'product_id', 'value': product_id}, {'name': 'product_name', 'value': product_name},
            {'name': 'region', 'value': region}] AS settings
    FROM dataset_catalog
    UNION ALL SELECT dataset_name, step, edit_id, action, settings FROM accepted
), surviving AS (
    SELECT dataset_name, last(edit_id ORDER BY step) AS last_edit_id,
           flatten(list(coalesce(settings, []) ORDER BY step)) AS entries
    FROM history h
    WHERE NOT EXISTS (
        SELECT 1 FROM history d WHERE d.dataset_name = h.dataset_name AND d.action = 'delete' AND d.step >= h.step
    )
    GROUP BY dataset_name
)
SELECT dataset_name,
       list_filter(entries, lambda entry: entry.name = 'bucket')[-1].value AS bucket,
       list_filter(entries, lambda entry: entry.name = 'data_set_arn')[-1].value AS data_set_arn,
       list_filter(entries, lambda entry: entry.name = 'product_id')[-1].value AS product_id,
       list_filter(entries, lambda entry: entry.name = 'product_name')[-1].value AS product_name,
       list_filter(entries, lambda entry: entry.name = 'region')[-1].value AS region,
       last_edit_id
FROM surviving
