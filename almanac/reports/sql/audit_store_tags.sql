-- uses: multipart_digests, accepted_checksums
WITH matched AS (
    SELECT *, replace(lower(etag), '"', '') = md5(content) AS is_plain,
           (SELECT max(part_size) FROM multipart_digests
            WHERE content_id = sha256(s.content) AND multipart_etag = replace(lower(s.etag), '"', '')) AS part_size,
           EXISTS (SELECT 1 FROM accepted_checksums WHERE content_id = sha256(s.content) AND checksum = s.etag[2:-2])
               AS is_accepted
    FROM stored_objects s
)
SELECT bucket, object_key,
       CASE WHEN is_plain THEN 'plain' WHEN part_size IS NOT NULL THEN 'multipart' ELSE 'mismatch' END AS verdict,
       part_size, verdict <> 'mismatch' AND NOT is_accepted AS false_change, size = octet_length(content) AS size_ok
FROM matched
