SELECT (row_number() OVER (ORDER BY round(pct, 9), name NULLS FIRST))::INTEGER AS position, name AS orgn_dist_name,
       records, pct AS avg_score_pct, pct - 89 AS vs_target, (SELECT rural_pct FROM nationwide) AS rural_avg_pct
FROM shown
WHERE summary = 'district' AND flag = 'Yes' AND pct IS NOT NULL
QUALIFY position <= 10
