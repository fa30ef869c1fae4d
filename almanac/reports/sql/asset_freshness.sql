-- uses: current_sources
WITH contents AS (
    SELECT dataset_name, asset_name, min(run_date) AS first_on, max(run_date) AS last_on
    FROM downloads WHERE content IS NOT NULL GROUP BY dataset_name, asset_name, content
), aged AS (
    SELECT dataset_name, asset_name, max(last_on) AS last_success_on, max(first_on) AS last_new_on,
           ((SELECT max(run_date) FROM downloads) - max(first_on))::INT AS age_days
    FROM current_sources LEFT JOIN contents USING (dataset_name, asset_name)
    GROUP BY dataset_name, asset_name
)
SELECT *, CASE WHEN age_days IS NULL THEN 'never_fetched' WHEN age_days > 38 THEN 'stale' ELSE 'fresh' END AS status
FROM aged
