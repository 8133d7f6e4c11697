SELECT orgn_dist_name, rural_urban, count(*) FILTER (stays) AS records, count(*) FILTER (NOT stays) AS removed_records,
       avg(score) FILTER (stays) AS avg_score, avg(avg_days_to_delr) FILTER (stays) AS avg_days
FROM (SELECT *, file_name IN (SELECT object_name FROM bucket_objects) AS stays FROM measured)
WHERE file_name IN (SELECT path FROM processed_log)
GROUP BY orgn_dist_name, rural_urban
HAVING bool_or(stays)
