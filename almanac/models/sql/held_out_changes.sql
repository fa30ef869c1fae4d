-- uses: payloads
-- The payloads of the newest run date that have an earlier one to differ from.
SELECT dataset_name, asset_name,
       content <> lag(content) OVER (PARTITION BY dataset_name, asset_name ORDER BY run_date) AS changed
FROM payloads
WHERE content IS NOT NULL
QUALIFY changed IS NOT NULL AND run_date = (SELECT max(run_date) FROM downloads)
