WITH audited AS (
    SELECT *, ['avg_days_to_delr', 'orgn_dist_name', 'orgn_zip_5', 'overall_moe', 'prodt', 'score', 'score_plus_1']
                  AS needed,
           needed || ['dest_zip_5', 'period_start'] AS known
    FROM headers
)
SELECT file_name,
       (SELECT count(*) FROM extract_lines l WHERE l.file_name = a.file_name AND line_no > header_no AND line <> '')
           AS data_lines,
       coalesce(array_to_string([n FOR n IN needed IF NOT list_contains(names, n)], ','), '') AS missing,
       coalesce(array_to_string(list_sort(list_distinct([n FOR n IN names IF NOT list_contains(known, n)])), ','), '')
           AS extra,
       lower(header) = (SELECT lower(header) FROM headers GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_layout
FROM audited a
