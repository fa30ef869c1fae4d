-- uses: accepted_checksums, distinct_downloads
WITH damaged AS (
    SELECT * FROM stored_objects s
    WHERE NOT EXISTS (SELECT 1 FROM accepted_checksums WHERE content_id = sha256(s.content) AND checksum = s.etag[2:-2])
), donors AS (
    SELECT * FROM distinct_downloads JOIN accepted_checksums ON content_id = sha256(content)
    QUALIFY row_number() OVER (PARTITION BY checksum ORDER BY download_id) = 1
)
SELECT bucket, object_key, if(download_id IS NULL, 'no_donor', 'restored') AS action, download_id AS donor_download_id,
       md5(coalesce(d.content, s.content)) AS md5, octet_length(coalesce(d.content, s.content)) AS size
FROM damaged s LEFT JOIN donors d ON d.checksum = s.etag[2:-2]
