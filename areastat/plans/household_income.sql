-- County median household income with its change, and the district's unweighted mean of county medians.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
annual AS (
    SELECT c.geo_fips AS fips, c.measure, year(v.date) AS year, v.value
    FROM cur v JOIN series_catalog c USING (series_id)
    WHERE c.frequency = 'A' AND c.measure IN ('MHINC') AND month(v.date) = 1 AND day(v.date) = 1),
counties AS (
    SELECT DISTINCT trim(fips) AS fips, trim(name) AS name, state FROM county_codes),
districts AS (
    SELECT state, trim(name) AS name, min(district) AS district FROM district_members GROUP BY 1, 2),
dims AS (
    SELECT c.fips, c.name, c.state, d.district FROM counties c LEFT JOIN districts d USING (state, name)),
r AS (
    SELECT d.state, d.district, d.fips, d.name, a.year, max(a.value) AS household_income
    FROM annual a JOIN dims d USING (fips) GROUP BY ALL),
dist AS (
    SELECT state, district, year,
           CASE WHEN count(household_income) = count(*) THEN round_even(avg(household_income), 0) END AS add_hhi
    FROM r WHERE district IS NOT NULL GROUP BY ALL)
SELECT r.state, r.fips, r.name, r.district, make_date(r.year, 1, 1) AS date,
       r.household_income, (round_even(((CAST(r.household_income AS DOUBLE) - CAST(rp.household_income AS DOUBLE)) / nullif(CAST(rp.household_income AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_hhi_chg,
       dc.add_hhi, (round_even(((CAST(dc.add_hhi AS DOUBLE) - CAST(dp.add_hhi AS DOUBLE)) / nullif(CAST(dp.add_hhi AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_hhi_chg
FROM r
LEFT JOIN r rp ON rp.fips = r.fips AND rp.year = r.year - 1
LEFT JOIN dist dc ON dc.state = r.state AND dc.district = r.district AND dc.year = r.year
LEFT JOIN dist dp ON dp.state = r.state AND dp.district = r.district AND dp.year = r.year - 1
WHERE r.year >= 2017
