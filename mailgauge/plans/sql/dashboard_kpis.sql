SELECT rural_pct, urban_pct, rural_pct - 89 AS rural_vs_target, urban_pct - 89 AS urban_vs_target,
       abs(rural_pct - urban_pct) AS gap_pct,
       CASE round(rural_pct, 9) > round(urban_pct, 9) WHEN true THEN 'Rural higher' WHEN false THEN 'Urban higher' END
           AS higher,
       rural_days, rural_days - urban_days AS days_vs_urban, total_records, total_records / 1e6 AS records_millions
FROM nationwide
