SELECT orgn_dist_name, rural_urban, count(*) AS records, count(*) FILTER (round(score, 9) >= 0.89) AS meeting,
       meeting / records AS meeting_share,
       count(*) FILTER (round(score - overall_moe, 9) >= 0.89) AS clearly_meeting,
       count(*) FILTER (round(score + overall_moe, 9) < 0.89) AS clearly_missing,
       round(avg(score), 9) >= 0.89 AS mean_meets_target
FROM measured
GROUP BY orgn_dist_name, rural_urban
