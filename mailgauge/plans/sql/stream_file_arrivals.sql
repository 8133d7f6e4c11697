SELECT batch_day AS arrival_day, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (is_new) AS new_files, coalesce(sum(size_bytes) FILTER (is_new), 0)::BIGINT AS new_bytes
FROM stored_files
GROUP BY batch_day
