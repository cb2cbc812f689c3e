-- Each district's LABF total on every county row of the date, null when a member value is missing.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
counties AS (
    SELECT DISTINCT trim(fips) AS fips, trim(name) AS name, state FROM county_codes),
districts AS (
    SELECT state, trim(name) AS name, min(district) AS district FROM district_members GROUP BY 1, 2),
dims AS (
    SELECT c.fips, c.name, c.state, d.district FROM counties c LEFT JOIN districts d USING (state, name)),
rows AS (
    SELECT d.fips, v.date, d.state, d.district, v.value
    FROM cur v JOIN series_catalog c USING (series_id) JOIN dims d ON d.fips = c.geo_fips
    WHERE c.measure = 'LABF' AND c.frequency = 'A' AND month(v.date) = 1 AND day(v.date) = 1)
SELECT fips, date, state, district, value,
       CASE WHEN district IS NOT NULL
                 AND count(value) OVER (PARTITION BY state, district, date) = count(*) OVER (PARTITION BY state, district, date)
            THEN sum(value) OVER (PARTITION BY state, district, date) END AS district_total,
       count(*) OVER (PARTITION BY state, district, date) AS district_counties
FROM rows
