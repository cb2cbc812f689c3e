-- Annual UNEMP series of every county, with the county attached.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
counties AS (SELECT DISTINCT trim(fips) AS fips, trim(name) AS name, state FROM county_codes)
SELECT k.fips, k.name, k.state, v.series_id, v.date, v.value
FROM cur v JOIN series_catalog c USING (series_id) JOIN counties k ON k.fips = c.geo_fips
WHERE c.measure = 'UNEMP' AND c.frequency = 'A'
