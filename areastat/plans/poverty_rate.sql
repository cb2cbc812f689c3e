-- Share of people in poverty in every county and district by year, with its one-year change.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
annual AS (
    SELECT c.geo_fips AS fips, c.measure, year(v.date) AS year, v.value
    FROM cur v JOIN series_catalog c USING (series_id)
    WHERE c.frequency = 'A' AND c.measure IN ('POVP', 'POP') AND month(v.date) = 1 AND day(v.date) = 1),
counties AS (
    SELECT DISTINCT trim(fips) AS fips, trim(name) AS name, state FROM county_codes),
districts AS (
    SELECT state, trim(name) AS name, min(district) AS district FROM district_members GROUP BY 1, 2),
dims AS (
    SELECT c.fips, c.name, c.state, d.district FROM counties c LEFT JOIN districts d USING (state, name)),
panel AS (
    SELECT d.state, d.district, d.fips, d.name, a.year,
           max(CASE WHEN a.measure = 'POVP' THEN a.value END) AS ppl_pov,
           CAST(round_even(max(CASE WHEN a.measure = 'POP' THEN a.value END) * 1000, 0) AS BIGINT) AS county_population
    FROM annual a JOIN dims d USING (fips) GROUP BY ALL),
r AS (SELECT *, (round_even((CAST(ppl_pov AS DOUBLE) / nullif(CAST(county_population AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_percent_in_pov FROM panel),
dist AS (
    SELECT state, district, year,
           (round_even((CAST(CASE WHEN count(CASE WHEN TRUE THEN 1 END) > 0 AND count(CASE WHEN TRUE THEN ppl_pov END) = count(CASE WHEN TRUE THEN 1 END) THEN sum(CASE WHEN TRUE THEN ppl_pov END) END AS DOUBLE) / nullif(CAST(CASE WHEN count(CASE WHEN TRUE THEN 1 END) > 0 AND count(CASE WHEN TRUE THEN county_population END) = count(CASE WHEN TRUE THEN 1 END) THEN sum(CASE WHEN TRUE THEN county_population END) END AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_percent_in_pov
    FROM r WHERE district IS NOT NULL GROUP BY ALL)
SELECT r.state, r.fips, r.name, r.district, make_date(r.year, 1, 1) AS date,
       r.ppl_pov, r.county_population, r.co_percent_in_pov,
       (round_even(((CAST(r.co_percent_in_pov AS DOUBLE) - CAST(rp.co_percent_in_pov AS DOUBLE)) / nullif(CAST(rp.co_percent_in_pov AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_pov_chg,
       dc.add_percent_in_pov, (round_even(((CAST(dc.add_percent_in_pov AS DOUBLE) - CAST(dp.add_percent_in_pov AS DOUBLE)) / nullif(CAST(dp.add_percent_in_pov AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_pov_chg
FROM r
LEFT JOIN r rp ON rp.fips = r.fips AND rp.year = r.year - 1
LEFT JOIN dist dc ON dc.state = r.state AND dc.district = r.district AND dc.year = r.year
LEFT JOIN dist dp ON dp.state = r.state AND dp.district = r.district AND dp.year = r.year - 1
WHERE r.year >= 2017
