WITH origins AS (
    SELECT origin AS zip, rural_urban, rural_urban = 'Yes' AS rural, count(*) AS records, sum(score) AS total
    FROM measured
    WHERE rural_urban IN ('Yes', 'No')
    GROUP BY ALL
),
gaps AS (
    SELECT zip, rural_urban, records, total / records AS avg_score,
           (SELECT avg(score) FILTER (rural_urban = 'Yes') - avg(score) FILTER (rural_urban = 'No')
            FROM measured) AS gap,
           sum(total) FILTER (rural) OVER rest / sum(records) FILTER (rural) OVER rest
               - sum(total) FILTER (NOT rural) OVER rest / sum(records) FILTER (NOT rural) OVER rest AS gap_without
    FROM origins
    WINDOW rest AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT *, sign(round(gap, 9)) * sign(round(gap_without, 9)) < 0 AS reverses_gap FROM gaps
