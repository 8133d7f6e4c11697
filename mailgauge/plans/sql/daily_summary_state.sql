SELECT batch_day, orgn_dist_name, prodt, rural_urban, count(*) AS records, sum(score) AS score_sum,
       coalesce(sum(avg_days_to_delr), 0) AS days_sum, count(avg_days_to_delr) AS days_count,
       coalesce(sum(score_plus_1), 0) AS plus_1_sum, count(score_plus_1) AS plus_1_count
FROM kept JOIN stored_files USING (file_name)
GROUP BY ALL
