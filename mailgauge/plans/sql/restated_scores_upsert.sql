WITH latest AS (
    SELECT origin, dest, prodt, period_start, file_name, score
    FROM measured JOIN stored_files USING (file_name)
    QUALIFY rank() OVER (PARTITION BY origin, dest, prodt, period_start ORDER BY updated_at DESC, file_name DESC) = 1
)
SELECT origin AS orgn_zip_5, dest AS dest_zip_5, prodt, period_start, file_name, count(*) AS records,
       avg(score) AS avg_score
FROM latest
GROUP BY ALL
