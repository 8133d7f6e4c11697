WITH numbers AS (
    SELECT DISTINCT try_cast(regexp_extract(file_name, '([0-9]+)[^/]*$', 1) AS DECIMAL(38, 0)) AS number
    FROM stored_files
)
SELECT number + 1 AS first_missing, above - 1 AS last_missing, above - number - 1 AS files
FROM (SELECT number, lead(number) OVER (ORDER BY number) AS above FROM numbers WHERE number IS NOT NULL)
WHERE above - number > 1
