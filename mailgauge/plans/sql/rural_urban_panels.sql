SELECT flag AS rural_urban, label, pct AS avg_score_pct, days AS avg_days, min(days) OVER () AS min_avg_days,
       max(days) OVER () AS max_avg_days
FROM shown
WHERE summary = 'rural_urban' AND flag IS NOT NULL
