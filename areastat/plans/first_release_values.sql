-- First published and latest value of every series period, and the revision between them.
WITH r AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date,
           row_number() OVER (PARTITION BY series_id, date ORDER BY vintage_date, fetched_at) AS first_rank,
           row_number() OVER (PARTITION BY series_id, date ORDER BY vintage_date DESC, fetched_at DESC) AS last_rank
    FROM series_observations)
SELECT f.series_id, f.date, f.value AS first_value, f.vintage_date AS first_vintage_date,
       l.value AS latest_value, l.value - f.value AS revision
FROM r f JOIN r l ON l.series_id = f.series_id AND l.date = f.date AND l.last_rank = 1
WHERE f.first_rank = 1
