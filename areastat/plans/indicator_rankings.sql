-- Rank of every county within its state each year on unemployment, poverty and income.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
annual AS (
    SELECT c.geo_fips AS fips, c.measure, year(v.date) AS year, v.value
    FROM cur v JOIN series_catalog c USING (series_id)
    WHERE c.frequency = 'A' AND c.measure IN ('UNEMP', 'LABF', 'MHINC', 'POVP', 'POP') AND month(v.date) = 1 AND day(v.date) = 1),
counties AS (
    SELECT DISTINCT trim(fips) AS fips, trim(name) AS name, state FROM county_codes),
districts AS (
    SELECT state, trim(name) AS name, min(district) AS district FROM district_members GROUP BY 1, 2),
dims AS (
    SELECT c.fips, c.name, c.state, d.district FROM counties c LEFT JOIN districts d USING (state, name)),
panel AS (
    SELECT d.state, d.fips, d.name, a.year,
           max(CASE WHEN a.measure = 'UNEMP' THEN a.value END) AS unemp,
           max(CASE WHEN a.measure = 'LABF' THEN a.value END) AS labf,
           max(CASE WHEN a.measure = 'MHINC' THEN a.value END) AS household_income,
           max(CASE WHEN a.measure = 'POVP' THEN a.value END) AS povp,
           round_even(max(CASE WHEN a.measure = 'POP' THEN a.value END) * 1000, 0) AS persons
    FROM annual a JOIN dims d USING (fips) GROUP BY ALL),
r AS (SELECT *, (round_even((CAST(unemp AS DOUBLE) / nullif(CAST(labf AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_unemployment_rate, (round_even((CAST(povp AS DOUBLE) / nullif(CAST(persons AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_percent_in_pov
      FROM panel)
SELECT state, fips, name, make_date(year, 1, 1) AS date,
       co_unemployment_rate,
       CASE WHEN co_unemployment_rate IS NOT NULL THEN rank() OVER (PARTITION BY state, year ORDER BY co_unemployment_rate ASC NULLS LAST) END AS ur_rank,
       co_percent_in_pov,
       CASE WHEN co_percent_in_pov IS NOT NULL THEN rank() OVER (PARTITION BY state, year ORDER BY co_percent_in_pov ASC NULLS LAST) END AS pov_rank,
       household_income,
       CASE WHEN household_income IS NOT NULL THEN rank() OVER (PARTITION BY state, year ORDER BY household_income DESC NULLS LAST) END AS hhi_rank,
       count(*) OVER (PARTITION BY state, year) AS counties
FROM r
