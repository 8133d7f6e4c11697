SELECT (SELECT count(path) FROM file_index) AS index_entries,
       (SELECT count(path) FROM file_index ANTI JOIN download_tracker USING (path)) AS remaining_entries,
       (SELECT count(DISTINCT path) FROM download_tracker) AS tracked_paths,
       count(*) AS stored_files,
       count(*) FILTER (is_new) AS new_files,
       coalesce(sum(size_bytes) FILTER (is_new), 0)::BIGINT AS new_bytes,
       (SELECT count(*) FROM processed_log) AS logged_entries,
       (SELECT count(*) FROM processed_log) + count(*) FILTER (is_new) AS logged_after_run
FROM stored_files
