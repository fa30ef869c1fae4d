-- uses: distinct_downloads
SELECT download_id, md5(content) AS md5, size FROM distinct_downloads
