-- Named steps that every statement in this folder may use.
WITH listings AS (
    SELECT edition, forhp_rural_approximation AS flag,
           if(regexp_full_match(zip_code, '[0-9]{1,4}'), lpad(zip_code, 5, '0'), zip_code) AS zip
    FROM (SELECT 'current' AS edition, * FROM rural_zips UNION ALL SELECT 'revised', * FROM rural_zips_revised)
    WHERE zip_code IS NOT NULL
),
editions AS (
    SELECT edition, zip, count(*) AS listings, count(DISTINCT flag) AS flags,
           CASE WHEN count(DISTINCT flag) = 1 THEN min(flag) END AS flag
    FROM listings
    GROUP BY edition, zip
),
zip_flags AS (SELECT * FROM editions WHERE edition = 'current'),
revised_flags AS (SELECT * FROM editions WHERE edition = 'revised'),
padded AS (
    SELECT *,
           if(regexp_full_match(orgn_zip_5, '[0-9]{1,4}'), lpad(orgn_zip_5, 5, '0'), orgn_zip_5) AS origin,
           if(regexp_full_match(dest_zip_5, '[0-9]{1,4}'), lpad(dest_zip_5, 5, '0'), dest_zip_5) AS dest,
           orgn_zip_5 IS NULL OR orgn_zip_5 = '-1' AS unknown_origin,
           score IS NULL AS no_score,
           overall_moe IS NULL OR isnan(overall_moe) OR overall_moe > 0.05 AS bad_margin
    FROM extracts
),
-- Every row, with padded ZIPs, the flags of both ends and the verdict of cleaning.
delivered AS (
    SELECT padded.*, o.flag AS rural_urban, d.flag AS dest_flag,
           NOT (unknown_origin OR no_score OR bad_margin) AS usable
    FROM padded LEFT JOIN zip_flags o ON o.zip = origin LEFT JOIN zip_flags d ON d.zip = dest
),
-- The usable rows, with NaN as a value.
kept AS (SELECT * FROM delivered WHERE usable),
-- The usable rows, with NaN as null.
measured AS (
    SELECT * REPLACE (if(isnan(score_plus_1), NULL, score_plus_1) AS score_plus_1,
                      if(isnan(avg_days_to_delr), NULL, avg_days_to_delr) AS avg_days_to_delr)
    FROM kept
    WHERE NOT isnan(score)
),
lanes AS (
    SELECT origin, dest, rural_urban, dest_flag, count(*) AS records, avg(score) AS avg_score,
           avg(avg_days_to_delr) AS avg_days
    FROM measured
    WHERE dest <> '-1'
    GROUP BY ALL
),
-- Each kept row once for every summary, with only the measures that the summary has.
summary_rows AS (
    SELECT 'rural_urban' AS summary, NULL::VARCHAR AS name, rural_urban, file_name, score,
           avg_days_to_delr AS days, score_plus_1
    FROM kept
    UNION ALL SELECT 'district', orgn_dist_name, rural_urban, file_name, score, avg_days_to_delr, NULL FROM kept
    UNION ALL SELECT 'mailtype', prodt, rural_urban, file_name, score, NULL, NULL FROM kept
),
side_rows AS (
    SELECT 'origin' AS summary, rural_urban, score FROM kept WHERE rural_urban IN ('Yes', 'No')
    UNION ALL SELECT 'dest', dest_flag, score FROM kept WHERE dest_flag IN ('Yes', 'No')
),
all_summaries AS (
    SELECT summary, name, rural_urban, count(*) AS records, avg(score) AS avg_score, avg(days) AS avg_days,
           avg(score_plus_1) AS avg_score_plus_1
    FROM (FROM summary_rows UNION ALL BY NAME FROM side_rows)
    GROUP BY ALL
),
-- The summaries as the dashboard sees them: a NaN mean is missing.
shown AS (
    SELECT summary, name, rural_urban AS flag, records,
           CASE rural_urban WHEN 'Yes' THEN 'Rural' WHEN 'No' THEN 'Urban' END AS label,
           if(isnan(avg_score), NULL, 100 * avg_score) AS pct,
           if(isnan(avg_days), NULL, avg_days) AS days
    FROM all_summaries
),
nationwide AS (
    SELECT max(pct) FILTER (flag = 'Yes') AS rural_pct, max(pct) FILTER (flag = 'No') AS urban_pct,
           max(days) FILTER (flag = 'Yes') AS rural_days, max(days) FILTER (flag = 'No') AS urban_days,
           coalesce(sum(records), 0)::BIGINT AS total_records
    FROM shown
    WHERE summary = 'rural_urban' AND flag IS NOT NULL
),
stored_files AS (
    SELECT object_name AS file_name, size_bytes, updated_at, updated_at::DATE AS batch_day,
           object_name NOT IN (SELECT path FROM processed_log) AS is_new
    FROM bucket_objects
    WHERE starts_with(object_name, 'extract') AND ends_with(object_name, '.gz')
),
-- The files that are counted once the new ones have been merged.
counted_files AS (
    SELECT DISTINCT path AS file_name, false AS is_new FROM processed_log
    UNION ALL SELECT file_name, true FROM stored_files WHERE is_new
),
headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(line, line_no) AS header,
           string_split(lower(header), ',') AS names
    FROM extract_lines
    GROUP BY file_name
),
-- The data lines, with their unquoted fields unless the quoting is broken.
split_lines AS (
    SELECT file_name, line_no, line, header, names,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN
               [if(field LIKE ',"%', replace(field[3:-2], '""', '"'), field[2:])
                FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)')]
           END AS fields
    FROM extract_lines JOIN headers USING (file_name)
    WHERE line_no > header_no AND line <> ''
),
named_fields AS (
    SELECT *,
           nullif(fields[list_position(names, 'orgn_zip_5')], '') AS orgn_zip_5,
           nullif(fields[list_position(names, 'dest_zip_5')], '') AS dest_zip_5,
           nullif(fields[list_position(names, 'orgn_dist_name')], '') AS orgn_dist_name,
           nullif(fields[list_position(names, 'prodt')], '') AS prodt,
           nullif(fields[list_position(names, 'period_start')], '') AS period,
           [nullif(fields[list_position(names, name)], '')
            FOR name IN ['score', 'score_plus_1', 'avg_days_to_delr', 'overall_moe']] AS measures
    FROM split_lines
),
judged_lines AS (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'quoting'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN len([m FOR m IN measures
                  IF NOT regexp_full_match(m, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')]) > 0
            THEN 'number'
        WHEN period IS DISTINCT FROM try_cast(period AS DATE)::VARCHAR OR length(period) <> 10 THEN 'date'
    END AS fault
    FROM named_fields
),
-- The data lines with their measures as numbers, their origin's flag and what becomes of them.
sorted_lines AS (
    SELECT judged_lines.*, flag, [try_cast(m AS DOUBLE) FOR m IN measures] AS numbers,
           CASE WHEN fault IS NOT NULL THEN 'malformed'
                WHEN orgn_zip_5 <> '-1' AND measures[1] IS NOT NULL AND try_cast(measures[4] AS DOUBLE) <= 0.05
                    THEN 'kept'
                ELSE 'rejected'
           END AS outcome
    FROM judged_lines
    LEFT JOIN zip_flags ON zip = if(regexp_full_match(orgn_zip_5, '[0-9]{1,4}'), lpad(orgn_zip_5, 5, '0'), orgn_zip_5)
)
