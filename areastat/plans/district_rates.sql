-- District unemployment and poverty rates as ratios of summed county counts.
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
    SELECT d.state, d.district, d.fips, v.date,
           max(CASE WHEN c.measure = 'UNEMP' THEN v.value END) AS unemp,
           max(CASE WHEN c.measure = 'LABF' THEN v.value END) AS labf,
           max(CASE WHEN c.measure = 'POVP' THEN v.value END) AS povp,
           max(CASE WHEN c.measure = 'POP' THEN v.value END) AS pop
    FROM cur v JOIN series_catalog c USING (series_id) JOIN dims d ON d.fips = c.geo_fips
    WHERE c.measure IN ('UNEMP', 'LABF', 'POVP', 'POP') AND c.frequency = 'A'
      AND month(v.date) = 1 AND day(v.date) = 1 AND d.district IS NOT NULL
    GROUP BY ALL),
d AS (
    SELECT state, district, date,
           CASE WHEN count(unemp) = count(*) THEN sum(unemp) END AS unemp,
           CASE WHEN count(labf) = count(*) THEN sum(labf) END AS labf,
           CASE WHEN count(povp) = count(*) THEN sum(povp) END AS povp,
           CASE WHEN count(pop) = count(*) THEN sum(pop) END AS pop
    FROM rows GROUP BY ALL)
SELECT state, district, date, (round_even((CAST(unemp AS DOUBLE) / nullif(CAST(labf AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS unemployment_rate,
       (round_even((CAST(povp AS DOUBLE) / nullif(CAST(pop * 1000.0 AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS poverty_rate
FROM d
