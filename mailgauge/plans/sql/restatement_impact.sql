WITH stated AS (
    SELECT origin, dest, prodt, period_start, updated_at, file_name, avg(score) AS score
    FROM measured JOIN stored_files USING (file_name)
    GROUP BY ALL
),
histories AS (
    SELECT period_start, list(score ORDER BY updated_at, file_name) AS figures
    FROM stated
    GROUP BY origin, dest, prodt, period_start
)
SELECT period_start, count(*) AS scores, count(*) FILTER (len(figures) > 1) AS restated,
       count(*) FILTER (len(figures) > 1 AND round(figures[-1] - figures[1], 9) <> 0) AS changed,
       avg(figures[1]) AS first_score, avg(figures[-1]) AS current_score,
       avg(abs(figures[-1] - figures[1])) FILTER (len(figures) > 1) AS avg_revision
FROM histories
GROUP BY period_start
