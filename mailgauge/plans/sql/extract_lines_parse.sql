SELECT file_name, line_no, orgn_zip_5, dest_zip_5, orgn_dist_name, prodt, try_cast(period AS DATE) AS period_start,
       try_cast(measures[1] AS DOUBLE) AS score, try_cast(measures[2] AS DOUBLE) AS score_plus_1,
       try_cast(measures[3] AS DOUBLE) AS avg_days_to_delr, try_cast(measures[4] AS DOUBLE) AS overall_moe
FROM judged_lines
WHERE fault IS NULL
