WITH ranked AS (
    SELECT orgn_dist_name, rural_urban, avg_days_to_delr AS days,
           count(*) OVER (PARTITION BY orgn_dist_name, rural_urban ORDER BY avg_days_to_delr) AS at_or_below,
           count(*) OVER (PARTITION BY orgn_dist_name, rural_urban) AS n
    FROM measured
    WHERE avg_days_to_delr IS NOT NULL
)
SELECT orgn_dist_name, rural_urban, count(*) AS records,
       min(days) FILTER (100 * at_or_below >= 50 * n) AS p50_days,
       min(days) FILTER (100 * at_or_below >= 90 * n) AS p90_days,
       min(days) FILTER (100 * at_or_below >= 99 * n) AS p99_days,
       max(days) AS max_days
FROM ranked
GROUP BY orgn_dist_name, rural_urban
