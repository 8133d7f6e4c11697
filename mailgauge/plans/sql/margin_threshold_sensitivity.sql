SELECT max_moe_pct, rural_urban, count(*) AS candidates, count(*) FILTER (overall_moe <= max_moe_pct / 100) AS kept,
       count(*) FILTER (overall_moe <= max_moe_pct / 100) / count(*) AS kept_share,
       avg(score) FILTER (overall_moe <= max_moe_pct / 100) AS avg_score
FROM (SELECT *, unnest([1, 2, 5, 10, 20, 100]) AS max_moe_pct FROM delivered)
WHERE NOT unknown_origin AND NOT isnan(score)
GROUP BY max_moe_pct, rural_urban
