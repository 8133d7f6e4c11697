WITH one_per_name AS (
    SELECT substring(name, 1, 50) AS mail_short, name AS prodt, pct AS avg_score_pct
    FROM shown
    WHERE summary = 'mailtype' AND flag = 'Yes' AND round(pct, 9) <= 100
    QUALIFY row_number() OVER (PARTITION BY mail_short ORDER BY round(pct, 9), name) = 1
)
SELECT (row_number() OVER (ORDER BY round(avg_score_pct, 9), prodt NULLS FIRST))::INTEGER AS position, *
FROM one_per_name
QUALIFY position <= 10
