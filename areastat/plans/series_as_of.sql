-- Each series' values as published on 2020-06-30: later vintages are ignored.
WITH r AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date,
           row_number() OVER (PARTITION BY series_id, date ORDER BY vintage_date DESC, fetched_at DESC) AS rn
    FROM series_observations WHERE vintage_date <= DATE '2020-06-30')
SELECT series_id, date, value, vintage_date FROM r WHERE rn = 1
