WITH products AS (
    SELECT prodt, median(floor(least(greatest(mean, -1), 1) * 1e4 + 0.500001)) / 1e4 AS typical
    FROM (SELECT prodt, avg(score) AS mean FROM measured GROUP BY file_name, prodt)
    GROUP BY prodt
), files AS (
    SELECT file_name, count(*) AS records, avg(score) AS avg_score, avg(typical) AS by_products,
           floor(least(greatest(avg(score - typical), -1), 1) * 1e4 + 0.500001) AS difference,
           sqrt(avg((score - typical) ** 2)) AS scatter, max(period_start) AS latest
    FROM measured JOIN products ON measured.prodt IS NOT DISTINCT FROM products.prodt
    GROUP BY file_name
), centred AS (
    SELECT *, median(floor(least(scatter, 1) * 1e4 + 0.500001)) OVER () / 1e4 AS in_files,
           by_products + if(count(*) OVER peers >= 5, median(difference) OVER peers, median(difference) OVER ()) / 1e4
               AS expected_score
    FROM files
    WINDOW peers AS (PARTITION BY latest)
), spread AS (
    SELECT *, 1.4826 * median(floor(least(abs(avg_score - expected_score), 1) * 1e4 + 0.500001)) OVER () / 1e4
        AS among_files
    FROM centred
)
SELECT file_name, records, avg_score, expected_score, sqrt(among_files ** 2 + in_files ** 2 / records) AS std_error,
       round(abs(avg_score - expected_score), 9) > round(5 * std_error + 1e-4, 9) AS unusual
FROM spread
