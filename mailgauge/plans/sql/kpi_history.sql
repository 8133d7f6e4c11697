WITH days AS (
    SELECT batch_day, count(*) AS new_records, count(rural_urban) AS flagged,
           sum(score) FILTER (rural_urban = 'Yes') AS rural_sum, count(*) FILTER (rural_urban = 'Yes') AS rural_count,
           sum(score) FILTER (rural_urban = 'No') AS urban_sum, count(*) FILTER (rural_urban = 'No') AS urban_count
    FROM measured JOIN stored_files USING (file_name)
    GROUP BY batch_day
)
SELECT batch_day, new_records, (sum(flagged) OVER so_far)::BIGINT AS total_records,
       100 * sum(rural_sum) OVER so_far / sum(rural_count) OVER so_far AS rural_pct,
       100 * sum(urban_sum) OVER so_far / sum(urban_count) OVER so_far AS urban_pct
FROM days
WINDOW so_far AS (ORDER BY batch_day)
