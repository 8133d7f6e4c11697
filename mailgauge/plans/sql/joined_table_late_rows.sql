SELECT period_start, count(*) FILTER (NOT is_new) AS records_before, count(*) FILTER (is_new) AS records_added,
       count(*) FILTER (rural_urban = 'Yes') AS rural_records,
       avg(score) FILTER (rural_urban = 'Yes') AS rural_avg_score
FROM measured JOIN counted_files USING (file_name)
GROUP BY period_start
