SELECT rural_urban AS old_flag, flag AS new_flag, count(DISTINCT origin) AS zips, count(*) AS records,
       avg(score) AS avg_score, avg(avg_days_to_delr) AS avg_days
FROM measured LEFT JOIN revised_flags ON zip = origin
GROUP BY ALL
