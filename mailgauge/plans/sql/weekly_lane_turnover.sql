WITH weeks AS (
    SELECT origin, dest, period_start, avg(score) AS score, min(period_start) OVER (PARTITION BY origin, dest) AS debut
    FROM measured
    WHERE dest <> '-1' AND period_start IS NOT NULL
    GROUP BY origin, dest, period_start
)
SELECT period_start, count(*) AS lanes, count(*) FILTER (period_start = debut) AS new_lanes,
       count(previous) AS continuing_lanes,
       count(*) FILTER (period_start > debut AND previous IS NULL) AS returning_lanes,
       avg(score - previous) AS like_for_like_change
FROM weeks
LEFT JOIN (SELECT origin, dest, period_start + 7 AS period_start, score AS previous FROM weeks)
    USING (origin, dest, period_start)
GROUP BY period_start
