SELECT date_trunc('week', period_start + 2)::DATE - 2 AS week_start, orgn_dist_name, rural_urban, count(*) AS records,
       avg(score) AS avg_score, avg(avg_days_to_delr) AS avg_days
FROM measured
WHERE period_start IS NOT NULL
GROUP BY ALL
