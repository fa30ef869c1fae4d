-- uses: payloads
-- The payloads of each dataset's latest run.
SELECT dataset_name, asset_name, run_date, download_id FROM payloads WHERE is_latest AND content IS NOT NULL
