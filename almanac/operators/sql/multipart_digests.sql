-- The multipart checksum of every downloaded or stored file, at each part size in use.
WITH files AS (
    SELECT content, sha256(content) AS content_id, md5(content) AS md5,
           unnest([8388608, 25600, 1024]::BIGINT[]) AS part_size
    FROM (SELECT content FROM downloads WHERE content IS NOT NULL UNION SELECT content FROM stored_objects)
), stretches AS (
    -- Cutting 256 parts at a time keeps a large file from being copied for each of its parts.
    SELECT * EXCLUDE (content), content[skipped + 1 : skipped + 256 * part_size] AS stretch
    FROM (SELECT *, unnest(range(0, greatest(octet_length(content), 1), 256 * part_size)) AS skipped FROM files)
), hashed AS (
    SELECT content_id, md5, part_size, flatten(list(list_transform(
               range(0, octet_length(stretch), part_size), lambda start: md5(stretch[start + 1 : start + part_size])
           ) ORDER BY skipped)) AS parts
    FROM stretches GROUP BY content_id, md5, part_size
)
SELECT content_id, md5, part_size, len(parts) AS n_parts,
       md5(unhex(coalesce(array_to_string(parts, ''), ''))) || '-' || n_parts AS multipart_etag
FROM hashed
