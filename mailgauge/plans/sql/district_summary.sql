SELECT orgn_dist_name, rural_urban, count(*) AS records, avg(score) AS avg_score, avg(avg_days_to_delr) AS avg_days
FROM kept
GROUP BY ALL
