WITH contents AS (
    SELECT file_name, count(*) AS file_rows,
           list_sort(list(struct_pack(orgn_zip_5, dest_zip_5, orgn_dist_name, prodt, period_start, score, score_plus_1,
                                      avg_days_to_delr, overall_moe))) AS content
    FROM extracts
    GROUP BY file_name
)
SELECT file_name, min(file_name) OVER copies AS first_name, count(*) OVER copies AS files, file_rows
FROM contents
WINDOW copies AS (PARTITION BY content)
QUALIFY files > 1
