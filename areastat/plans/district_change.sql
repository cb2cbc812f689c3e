-- One-year change of each district's LABF total, over district-years.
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
    SELECT d.state, d.district, v.date, v.value
    FROM cur v JOIN series_catalog c USING (series_id) JOIN dims d ON d.fips = c.geo_fips
    WHERE c.measure = 'LABF' AND c.frequency = 'A' AND month(v.date) = 1 AND day(v.date) = 1
      AND d.district IS NOT NULL),
t AS (SELECT state, district, date, CASE WHEN count(value) = count(*) THEN sum(value) END AS total
      FROM rows GROUP BY ALL)
SELECT a.state, a.district, a.date, a.total, b.total AS prior_total, (round_even(((CAST(a.total AS DOUBLE) - CAST(b.total AS DOUBLE)) / nullif(CAST(b.total AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS change_pct
FROM t a LEFT JOIN t b ON b.state = a.state AND b.district = a.district AND year(b.date) = year(a.date) - 1
