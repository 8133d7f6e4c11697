SELECT file_name, orgn_zip_5, dest_zip_5, orgn_dist_name, prodt, period_start, score, score_plus_1,
       avg_days_to_delr, overall_moe, rural_urban
FROM kept
WHERE regexp_full_match(file_name, 'extract[^/]*\.gz')
