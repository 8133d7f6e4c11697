WITH RECURSIVE bad AS (
    SELECT orgn_dist_name, period_start, count(*) AS n, sum(score) AS total
    FROM measured
    WHERE rural_urban = 'Yes' AND orgn_dist_name IS NOT NULL AND period_start IS NOT NULL
    GROUP BY ALL
    HAVING round(avg(score), 9) < 0.89
),
chains AS (
    SELECT b.*, b.period_start AS first_period
    FROM bad b ANTI JOIN bad e ON e.orgn_dist_name = b.orgn_dist_name AND e.period_start = b.period_start - 7
    UNION ALL
    SELECT b.*, first_period
    FROM chains c JOIN bad b ON b.orgn_dist_name = c.orgn_dist_name AND b.period_start = c.period_start + 7
)
SELECT orgn_dist_name, first_period, max(period_start) AS last_period, count(*)::INTEGER AS weeks,
       sum(n)::BIGINT AS records, sum(total) / sum(n) AS avg_score
FROM chains
GROUP BY orgn_dist_name, first_period
HAVING count(*) >= 3
