WITH rural AS (SELECT * FROM measured WHERE rural_urban = 'Yes'),
cells AS (SELECT orgn_dist_name, prodt, count(*) AS records, avg(score) AS avg_score FROM rural GROUP BY ALL)
SELECT orgn_dist_name,
       (row_number() OVER (PARTITION BY orgn_dist_name ORDER BY round(avg_score, 9), prodt))::INTEGER AS position,
       prodt, records, avg_score, national_score
FROM cells JOIN (SELECT prodt, avg(score) AS national_score FROM rural GROUP BY prodt) USING (prodt)
WHERE orgn_dist_name IS NOT NULL AND records >= 5
QUALIFY position <= 3
