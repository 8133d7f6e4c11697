WITH stage_files AS (
    SELECT 'before' AS stage, file_name FROM counted_files WHERE NOT is_new
    UNION ALL SELECT 'after', file_name FROM counted_files
),
stage_rows AS (SELECT * FROM stage_files JOIN kept USING (file_name)),
rates AS (
    SELECT stage, count(rural_urban) AS flagged, 100 * avg(score) FILTER (rural_urban = 'Yes') AS rural,
           100 * avg(score) FILTER (rural_urban = 'No') AS urban
    FROM stage_rows
    GROUP BY stage
),
districts AS (
    SELECT stage, orgn_dist_name, avg(score) AS mean
    FROM stage_rows
    WHERE rural_urban = 'Yes' AND orgn_dist_name IS NOT NULL
    GROUP BY ALL
)
SELECT stage, (SELECT count(*) FROM stage_files f WHERE f.stage = s.stage) AS files,
       coalesce(flagged, 0) AS total_records, if(isnan(rural), NULL, rural) AS rural_pct,
       if(isnan(urban), NULL, urban) AS urban_pct,
       (SELECT first(orgn_dist_name ORDER BY round(mean, 9), orgn_dist_name)
        FROM districts d WHERE d.stage = s.stage AND NOT isnan(mean)) AS worst_district
FROM (VALUES ('before'), ('after')) s (stage) LEFT JOIN rates USING (stage)
