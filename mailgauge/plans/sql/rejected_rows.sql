SELECT * EXCLUDE (origin, dest)
FROM padded
WHERE unknown_origin OR no_score OR bad_margin
