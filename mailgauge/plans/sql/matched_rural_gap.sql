-- Every rural row is set against the mean urban score of its stratum.
WITH compared AS (
    SELECT prodt, period_start, dest[:3] AS area, rural_urban = 'Yes' AS rural, score,
           if(rural, score, NULL) - avg(if(rural, NULL, score)) OVER (PARTITION BY prodt, period_start, area) AS gap
    FROM measured
    WHERE rural_urban IN ('Yes', 'No') AND dest <> '-1' AND period_start IS NOT NULL
)
SELECT prodt, count(*) FILTER (rural) AS rural_records, count(gap) AS matched_records,
       count(DISTINCT (period_start, area)) FILTER (gap IS NOT NULL) AS matched_strata,
       avg(score) FILTER (rural) - avg(score) FILTER (NOT rural) AS plain_gap, avg(gap) AS matched_gap
FROM compared
GROUP BY prodt
