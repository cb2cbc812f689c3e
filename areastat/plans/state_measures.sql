-- Yearly indicator table of every state.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
states AS (SELECT DISTINCT substr(trim(fips), 1, 2) AS ss, state FROM county_codes),
ids AS (
    SELECT ss, state, 'MHINC' || ss || '000A' AS series_id, 'income' AS item FROM states
    UNION ALL SELECT ss, state, 'URATE' || ss || '000A', 'urate' FROM states
    UNION ALL SELECT ss, state, 'POVR' || ss || '000A', 'povr' FROM states
    UNION ALL SELECT ss, state, 'HSGR' || ss || '000A', 'hsgr' FROM states
    UNION ALL SELECT ss, state, state || 'POP', 'pop' FROM states),
ser AS (
    SELECT i.ss, i.state, year(v.date) AS year, i.item, v.value
    FROM cur v JOIN ids i USING (series_id)
    WHERE month(v.date) = 1 AND day(v.date) = 1 AND year(v.date) >= 2008),
emp AS (
    SELECT trim(area_fips) AS area_fips, year, max(annual_avg_emplvl) AS emplvl
    FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A'
    GROUP BY 1, 2),
gdp AS (
    SELECT trim(GeoFips) AS geo_fips, TRY_CAST(trim(TimePeriod) AS INTEGER) AS year, max(CASE WHEN regexp_full_match(replace(trim(DataValue), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(trim(DataValue), ',', '') AS DOUBLE) END) AS value
    FROM gdp_regional WHERE trim(Code) = 'CAGDP2-1' GROUP BY 1, 2),
long AS (
    SELECT * FROM ser
    UNION ALL
    SELECT s.ss, s.state, e.year, 'emp', CAST(e.emplvl AS DOUBLE)
    FROM emp e JOIN states s ON substr(e.area_fips, 1, 2) = s.ss
    WHERE regexp_full_match(e.area_fips, '[0-9]{2}000') AND e.year >= 2014
    UNION ALL
    SELECT s.ss, s.state, g.year, 'gdp', g.value
    FROM gdp g JOIN states s ON substr(g.geo_fips, 1, 2) = s.ss
    WHERE regexp_full_match(g.geo_fips, '[0-9]{2}000') AND g.year >= 2017),
w AS (
    SELECT ss, state, year,
           max(CASE WHEN item = 'income' THEN value END) AS income,
           max(CASE WHEN item = 'urate' THEN value END) AS urate,
           max(CASE WHEN item = 'povr' THEN value END) AS povr,
           max(CASE WHEN item = 'hsgr' THEN value END) AS hsgr,
           max(CASE WHEN item = 'pop' THEN value END) AS pop,
           max(CASE WHEN item = 'emp' THEN value END) AS emp,
           max(CASE WHEN item = 'gdp' THEN value END) AS gdp
    FROM long GROUP BY ALL)
SELECT make_date(a.year, 1, 1) AS date, a.state,
       a.income AS median_household_income, a.urate AS unemployment_rate, a.povr AS poverty_rate,
       a.hsgr AS hs_graduation_rate,
       (round_even(((CAST(a.pop AS DOUBLE) - CAST(p9.pop AS DOUBLE)) / nullif(CAST(p9.pop AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS pop_change_10yr,
       (round_even(((CAST(a.income AS DOUBLE) - CAST(p1.income AS DOUBLE)) / nullif(CAST(p1.income AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS hhi_chg,
       (round_even(((CAST(a.urate AS DOUBLE) - CAST(p1.urate AS DOUBLE)) / nullif(CAST(p1.urate AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS ur_chg,
       (round_even(((CAST(a.povr AS DOUBLE) - CAST(p1.povr AS DOUBLE)) / nullif(CAST(p1.povr AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS pov_chg,
       (round_even(((CAST(a.hsgr AS DOUBLE) - CAST(p1.hsgr AS DOUBLE)) / nullif(CAST(p1.hsgr AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS hsg_chg,
       CAST(a.emp AS BIGINT) AS avg_employment,
       (round_even(((CAST(a.emp AS DOUBLE) - CAST(p4.emp AS DOUBLE)) / nullif(CAST(p4.emp AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS emp_change_5yr,
       a.gdp AS gdp_thousands,
       (round_even(((CAST(a.gdp AS DOUBLE) - CAST(p1.gdp AS DOUBLE)) / nullif(CAST(p1.gdp AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS gdp_growth
FROM w a
LEFT JOIN w p1 ON p1.ss = a.ss AND p1.state = a.state AND p1.year = a.year - 1
LEFT JOIN w p4 ON p4.ss = a.ss AND p4.state = a.state AND p4.year = a.year - 4
LEFT JOIN w p9 ON p9.ss = a.ss AND p9.state = a.state AND p9.year = a.year - 9
WHERE a.year >= 2017
