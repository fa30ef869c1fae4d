-- uses: asset_versions
SELECT dataset_name, asset_name, version_no, md5(content) AS md5, n_downloads, valid_from, valid_to
FROM asset_versions
