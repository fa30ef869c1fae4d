-- uses: asset_versions, publication_times
SELECT v.dataset_name, asset_name, version_no, valid_from AS changed_at, revision_id, published_at,
       floor((epoch_us(published_at) - epoch_us(valid_from)) / 1000000)::BIGINT AS lag_seconds
FROM asset_versions v
LEFT JOIN (SELECT * FROM revisions JOIN publication_times USING (revision_id) WHERE finalized) r
  ON r.dataset_name = v.dataset_name AND created_at >= valid_from AND created_at < coalesce(valid_to, 'infinity')
WHERE version_no > 1
QUALIFY row_number() OVER (PARTITION BY v.dataset_name, asset_name, version_no ORDER BY published_at, revision_id) = 1
