SELECT CASE rural_urban WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' ELSE 'Unknown' END AS origin_label,
       CASE dest_flag WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' ELSE 'Unknown' END AS dest_label,
       count(*) AS records, count(*) / (SELECT count(*) FROM measured) AS share, avg(score) AS avg_score,
       avg(avg_days_to_delr) AS avg_days
FROM measured
GROUP BY origin_label, dest_label
