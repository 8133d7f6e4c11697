SELECT count(*) AS rows_in, count(*) FILTER (unknown_origin) AS unknown_origin, count(*) FILTER (no_score) AS no_score,
       count(*) FILTER (bad_margin) AS bad_margin, count(*) FILTER (usable) AS kept,
       count(*) FILTER (usable AND rural_urban IS NULL) AS unflagged
FROM delivered
