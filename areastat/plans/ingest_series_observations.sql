-- Typed published values, one per series, period and vintage; unparseable rows left out.
WITH good AS (
    SELECT * FROM series_observations
    WHERE trim(value) IS NULL OR trim(value) IN ('', '.') OR regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')),
r AS (
    SELECT series_id, date, vintage_date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value,
           row_number() OVER (PARTITION BY series_id, date, vintage_date ORDER BY fetched_at DESC) AS rn,
           min(fetched_at) OVER (PARTITION BY series_id, date, vintage_date) AS first_fetched_at
    FROM good)
SELECT r.series_id, r.date, r.vintage_date, r.value, r.value IS NULL AS missing, r.first_fetched_at,
       c.frequency, c.geo_fips
FROM r LEFT JOIN series_catalog c USING (series_id)
WHERE r.rn = 1
