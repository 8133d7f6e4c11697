SELECT grouping(orgn_dist_name) = 0 AS by_district, grouping(prodt) = 0 AS by_product,
       grouping(rural_urban) = 0 AS by_flag, orgn_dist_name, prodt, rural_urban, count(*) AS records,
       avg(score) AS avg_score, avg(avg_days_to_delr) AS avg_days, avg(score_plus_1) AS avg_score_plus_1
FROM kept
GROUP BY CUBE (orgn_dist_name, prodt, rural_urban)
HAVING count(*) > 0
