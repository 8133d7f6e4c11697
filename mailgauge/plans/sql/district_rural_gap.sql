WITH districts AS (
    SELECT orgn_dist_name, count(*) FILTER (rural) AS rural_records, count(*) FILTER (NOT rural) AS urban_records,
           100 * avg(score) FILTER (rural) AS rural_pct, 100 * avg(score) FILTER (NOT rural) AS urban_pct,
           avg(avg_days_to_delr) FILTER (rural) AS rural_days, avg(avg_days_to_delr) FILTER (NOT rural) AS urban_days,
           rural_pct - urban_pct AS gap_pct
    FROM (SELECT *, rural_urban = 'Yes' AS rural FROM measured WHERE rural_urban IN ('Yes', 'No'))
    GROUP BY orgn_dist_name
)
SELECT *, CASE WHEN gap_pct IS NOT NULL THEN
    (SELECT 1 + count(*) FROM districts o WHERE round(o.gap_pct, 9) < round(d.gap_pct, 9))::INTEGER
END AS gap_rank
FROM districts d
