WITH sent AS (
    SELECT origin AS zip, count(*) AS n, avg(score) AS sent_score, avg(avg_days_to_delr) AS sent_days,
           count(DISTINCT dest) FILTER (dest <> '-1') AS partners
    FROM measured
    GROUP BY origin
),
received AS (
    SELECT dest AS zip, count(*) AS n, avg(score) AS received_score, avg(avg_days_to_delr) AS received_days
    FROM measured
    WHERE dest <> '-1'
    GROUP BY dest
)
SELECT zip, flag, coalesce(sent.n, 0) AS sent_records, sent_score, sent_days,
       coalesce(received.n, 0) AS received_records, received_score, received_days, coalesce(partners, 0) AS destinations
FROM sent FULL JOIN received USING (zip) LEFT JOIN zip_flags USING (zip)
