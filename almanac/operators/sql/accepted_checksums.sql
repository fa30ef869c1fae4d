-- uses: multipart_digests
-- The two checksums under which an etag matches a file.
SELECT content_id, unnest([md5, multipart_etag]) AS checksum FROM multipart_digests WHERE part_size = 8388608
