-- uses: distinct_downloads
WITH fetches AS (
    SELECT run_date, first(host ORDER BY url IS NULL, attempt, download_id) AS host,
           min(attempt) FILTER (content IS NOT NULL) AS succeeded_at, coalesce(succeeded_at, 5) AS tries
    FROM distinct_downloads WHERE attempt BETWEEN 1 AND 5
    GROUP BY dataset_name, asset_name, run_date
)
SELECT host, run_date, count(*) AS n_fetches, count(*) FILTER (succeeded_at = 1) AS n_first_try,
       count(*) FILTER (succeeded_at > 1) AS n_recovered, count(*) FILTER (succeeded_at IS NULL) AS n_exhausted,
       avg(tries) AS mean_tries, sum([0, 0, 200, 600, 1200][tries])::BIGINT AS pause_ms
FROM fetches
GROUP BY host, run_date
