-- uses: distinct_downloads
SELECT host, date_trunc('minute', fetched_at) AS window_start, count(*) AS n_tries,
       count(*) - count(content) AS n_failed, count(*) FILTER (http_status = 429) AS n_throttled,
       n_failed / n_tries AS failure_rate
FROM distinct_downloads
WHERE received_at <= fetched_at + INTERVAL 168 HOUR
GROUP BY host, window_start
