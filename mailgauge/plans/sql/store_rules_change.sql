WITH first_files AS (
    SELECT object_name AS file_name FROM bucket_objects WHERE object_name IN (FROM processed_log)
), later AS (
    SELECT padded.*, flag
    FROM padded LEFT JOIN revised_flags ON zip = origin
    WHERE NOT (unknown_origin OR no_score) AND file_name IN (FROM first_files UNION SELECT file_name FROM stored_files)
), stages AS (
    SELECT 'start' AS stage, orgn_dist_name, rural_urban, score, avg_days_to_delr
    FROM kept JOIN first_files USING (file_name)
    UNION ALL SELECT 'new_zips', orgn_dist_name, flag, score, avg_days_to_delr FROM later WHERE NOT bad_margin
    UNION ALL SELECT 'new_limit', orgn_dist_name, flag, score, avg_days_to_delr FROM later WHERE overall_moe <= 0.1
)
SELECT stage, orgn_dist_name, rural_urban, count(*) AS records, avg(score) AS avg_score,
       avg(avg_days_to_delr) AS avg_days
FROM stages
GROUP BY ALL
