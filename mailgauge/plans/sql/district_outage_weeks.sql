WITH weeks AS (
    SELECT orgn_dist_name, period_start, count(*) AS records, avg(score) AS avg_score
    FROM measured
    WHERE period_start IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
),
usual AS (SELECT orgn_dist_name, median(avg_score) AS usual_score FROM weeks GROUP BY ALL),
spreads AS (
    SELECT orgn_dist_name, usual_score, median(abs(avg_score - usual_score)) AS spread
    FROM weeks JOIN usual USING (orgn_dist_name)
    GROUP BY ALL
)
SELECT *
FROM weeks JOIN spreads USING (orgn_dist_name)
WHERE round(spread, 9) > 0 AND round(avg_score, 9) < round(usual_score - 4.5 * spread, 9)
