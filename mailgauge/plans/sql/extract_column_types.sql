WITH cells AS (
    SELECT unnest(names) AS column_name, unnest(fields) AS field
    FROM split_lines
    WHERE len(fields) = len(names) AND line <> header
),
classed AS (
    SELECT *, CASE
        WHEN field = '' THEN 'empty'
        WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN 'integer'
        WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN') THEN 'decimal'
        WHEN field = try_cast(field AS DATE)::VARCHAR AND length(field) = 10 THEN 'date'
        ELSE 'other'
    END AS kind
    FROM cells
)
SELECT column_name, count(*) FILTER (kind = 'empty') AS empties, count(*) FILTER (kind = 'integer') AS integers,
       count(*) FILTER (kind = 'decimal') AS decimals, count(*) FILTER (kind = 'date') AS dates,
       count(*) FILTER (kind = 'other') AS others,
       count(*) FILTER (regexp_full_match(field, '0[0-9]+')) AS leading_zeros,
       CASE WHEN bool_and(kind = 'integer') FILTER (kind <> 'empty') THEN 'integer'
            WHEN bool_and(kind IN ('integer', 'decimal')) FILTER (kind <> 'empty') THEN 'double'
            WHEN bool_and(kind = 'date') FILTER (kind <> 'empty') THEN 'date'
            ELSE 'string' END AS inferred_type
FROM classed
GROUP BY column_name
