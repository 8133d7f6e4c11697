SELECT orgn_dist_name, rural_urban, count(*) AS records, avg(score) AS avg_score,
       sum(weight * score) / sum(weight) AS weighted_score, sum(weight) ^ 2 / sum(weight ^ 2) AS effective_records
FROM (SELECT *, 1 / greatest(overall_moe, 0.005) ^ 2 AS weight FROM measured)
GROUP BY ALL
