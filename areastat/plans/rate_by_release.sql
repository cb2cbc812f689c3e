-- Every county's unemployment rate on each day on which one of its inputs was released, found by replaying all days.
WITH inputs AS (
    SELECT DISTINCT trim(c.fips) AS fips, o.date, s.measure, o.vintage_date, o.fetched_at,
           CASE WHEN regexp_full_match(trim(o.value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(o.value) AS DOUBLE) END AS value
    FROM series_observations o JOIN series_catalog s USING (series_id) JOIN county_codes c ON trim(c.fips) = s.geo_fips
    WHERE s.frequency = 'A' AND s.measure IN ('UNEMP', 'LABF') AND month(o.date) = 1 AND day(o.date) = 1 AND year(o.date) >= 2017),
days AS (SELECT DISTINCT fips, date, vintage_date AS valid_from FROM inputs),
replayed AS (
    SELECT d.fips, d.date, d.valid_from, i.measure, i.value,
           row_number() OVER (PARTITION BY d.fips, d.date, d.valid_from, i.measure ORDER BY i.vintage_date DESC, i.fetched_at DESC) AS place
    FROM days d JOIN inputs i ON i.fips = d.fips AND i.date = d.date AND i.vintage_date <= d.valid_from),
both_inputs AS (
    SELECT fips, date, valid_from, max(CASE WHEN measure = 'UNEMP' THEN value END) AS num_unemployed,
           max(CASE WHEN measure = 'LABF' THEN value END) AS clf
    FROM replayed WHERE place = 1 GROUP BY ALL)
SELECT fips, date, valid_from, (SELECT min(n.valid_from) FROM days n WHERE n.fips = b.fips AND n.date = b.date AND n.valid_from > b.valid_from) AS valid_to,
       num_unemployed, clf, round_even(num_unemployed / nullif(clf, 0) * 10000.0, 0) / 10000.0 * 100.0 + 0.0 AS unemployment_rate
FROM both_inputs b
