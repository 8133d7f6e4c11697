SELECT file_name, orgn_zip_5, dest_zip_5, orgn_dist_name, prodt, period_start, score, score_plus_1,
       avg_days_to_delr, overall_moe,
       CASE rural_urban WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' END AS origin_label,
       CASE dest_flag WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' END AS dest_label
FROM kept
