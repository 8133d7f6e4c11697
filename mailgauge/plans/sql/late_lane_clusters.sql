WITH RECURSIVE late AS (
    SELECT origin, dest FROM lanes WHERE origin <> dest AND records >= 3 AND round(avg_score, 9) < 0.89
),
links AS MATERIALIZED (SELECT origin AS here, dest AS there FROM late UNION SELECT dest, origin FROM late),
-- A ZIP takes over any smaller name that a neighbour has just taken, until no name changes.
members (zip, cluster) USING KEY (zip) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(changed.cluster)
    FROM members changed JOIN links ON here = changed.zip JOIN recurring.members known ON known.zip = there
    WHERE changed.cluster < known.cluster
    GROUP BY there
)
SELECT zip, cluster, count(*) OVER whole AS cluster_zips, (sum(lanes_out) OVER whole)::BIGINT AS cluster_lanes
FROM members LEFT JOIN (SELECT origin AS zip, count(*) AS lanes_out FROM late GROUP BY origin) USING (zip)
WINDOW whole AS (PARTITION BY cluster)
