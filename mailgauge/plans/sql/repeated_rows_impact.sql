WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY orgn_zip_5, dest_zip_5, orgn_dist_name, prodt, period_start, score,
                                              score_plus_1, avg_days_to_delr, overall_moe) = 1 AS is_first
    FROM measured
)
SELECT rural_urban, count(*) AS records, avg(score) AS avg_score, count(*) FILTER (is_first) AS distinct_records,
       avg(score) FILTER (is_first) AS distinct_avg_score
FROM numbered
GROUP BY rural_urban
