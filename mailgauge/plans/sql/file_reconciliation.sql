WITH loaded AS (SELECT file_name AS path, count(*) AS records FROM extracts GROUP BY ALL),
paths AS (
    SELECT path FROM file_index UNION SELECT path FROM download_tracker UNION SELECT path FROM processed_log
    UNION SELECT path FROM loaded UNION SELECT file_name FROM stored_files
)
SELECT path,
       path IN (SELECT path FROM file_index WHERE path IS NOT NULL) AS indexed,
       path IN (SELECT path FROM download_tracker) AS tracked,
       path IN (SELECT object_name FROM bucket_objects) AS stored,
       path IN (SELECT path FROM processed_log) AS logged,
       coalesce(records, 0) AS extract_rows
FROM paths LEFT JOIN loaded USING (path)
WHERE path <> ''
