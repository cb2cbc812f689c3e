-- Current values with the series' measure, frequency, area and county name.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
counties AS (SELECT DISTINCT trim(fips) AS fips, trim(name) AS name FROM county_codes)
SELECT v.series_id, v.date, v.value, c.measure, c.frequency, c.geo_fips, k.name AS county_name
FROM cur v LEFT JOIN series_catalog c USING (series_id)
LEFT JOIN counties k ON k.fips = c.geo_fips
