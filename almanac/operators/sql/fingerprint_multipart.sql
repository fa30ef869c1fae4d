-- uses: distinct_downloads, multipart_digests
SELECT download_id, part_size, n_parts, multipart_etag
FROM distinct_downloads JOIN multipart_digests ON content_id = sha256(content)
WHERE part_size IN (8388608, 1024)
