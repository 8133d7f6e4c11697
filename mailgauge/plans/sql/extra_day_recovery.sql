SELECT prodt, rural_urban, count(*) AS records, avg(score) AS avg_score, avg(score_plus_1) AS avg_score_plus_1,
       CASE WHEN min(score) < 1 THEN sum(score_plus_1 - score) / sum(1 - score) END AS recovered_share,
       CASE WHEN round(avg_score, 9) >= 0.89 THEN 'met'
            WHEN round(avg_score_plus_1, 9) >= 0.89 THEN 'met_with_extra_day'
            ELSE 'missed' END AS target_status
FROM measured
WHERE 0 <= score AND score <= score_plus_1 AND score_plus_1 <= 1
GROUP BY prodt, rural_urban
