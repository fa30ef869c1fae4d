-- uses: monthly_changes
WITH placed AS (
    SELECT *, avg(change) OVER (PARTITION BY series_id) AS overall_mean, avg(change) OVER season AS season_mean,
           count(*) OVER season AS season_count,
           (sum(change) OVER season * 10000)::HUGEINT * 1000000000 // count(*) OVER season AS exact_mean
    FROM monthly_changes
    WINDOW season AS (PARTITION BY series_id, month(month))
)
SELECT series_id, count(*) AS n_changes,
       CASE WHEN min(change) < max(change)
            THEN sum(pow(season_mean - overall_mean, 2)) / sum(pow(change - overall_mean, 2)) END AS seasonal_share,
       11 / (count(*) - 1) AS chance_share,
       first(month(month) ORDER BY exact_mean DESC, month(month))::INT AS peak_month
FROM placed
GROUP BY series_id
HAVING count(DISTINCT month(month)) = 12 AND min(season_count) >= 2
