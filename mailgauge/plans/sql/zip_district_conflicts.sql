WITH pairs AS (
    SELECT origin AS zip, orgn_dist_name, count(*) AS n
    FROM padded
    WHERE NOT unknown_origin AND orgn_dist_name IS NOT NULL
    GROUP BY ALL
)
SELECT zip, count(*) AS districts, sum(n)::BIGINT AS records,
       first(orgn_dist_name ORDER BY n DESC, orgn_dist_name) AS main_district,
       (sum(n) - max(n))::BIGINT AS other_records
FROM pairs
GROUP BY zip
HAVING count(*) > 1
