-- The 43-column county table: every county and year with a row in any source, its seven
-- indicators, and its district's values (each over the district's counties with that measure).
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
emp AS (
    SELECT trim(area_fips) AS area_fips, year, max(annual_avg_emplvl) AS emplvl
    FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A'
    GROUP BY 1, 2),
gdp AS (
    SELECT trim(GeoFips) AS geo_fips, TRY_CAST(trim(TimePeriod) AS INTEGER) AS year, max(CASE WHEN regexp_full_match(replace(trim(DataValue), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(trim(DataValue), ',', '') AS DOUBLE) END) AS value
    FROM gdp_regional WHERE trim(Code) = 'CAGDP2-1' GROUP BY 1, 2),
survey AS (
    SELECT trim(geoid) AS geoid, CAST(trim(year) AS INTEGER) AS year, trim(variable) AS variable, estimate
    FROM survey_estimates),
components AS (
    SELECT geoid, year, max(CASE WHEN variable = 'S1501_C01_003' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_004' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_005' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_009' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_010' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_011' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_012' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_013' THEN estimate END) AS total_hsg,
           max(CASE WHEN variable = 'S1501_C01_001' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_006' THEN estimate END) AS total_18up_pop
    FROM survey GROUP BY geoid, year),
ser AS (
    SELECT d.state, d.district, d.fips, d.name, a.year,
           max(CASE WHEN a.measure = 'UNEMP' THEN a.value END) AS unemp,
           max(CASE WHEN a.measure = 'LABF' THEN a.value END) AS labf,
           max(CASE WHEN a.measure = 'MHINC' THEN a.value END) AS mhinc,
           max(CASE WHEN a.measure = 'POVP' THEN a.value END) AS povp,
           max(CASE WHEN a.measure = 'POP' THEN a.value END) AS pop,
           bool_or(a.measure = 'UNEMP') AS has_unemp, bool_or(a.measure = 'LABF') AS has_labf,
           bool_or(a.measure = 'MHINC') AS has_mhinc, bool_or(a.measure = 'POVP') AS has_povp,
           bool_or(a.measure = 'POP') AS has_pop
    FROM annual a JOIN dims d USING (fips) GROUP BY ALL),
emp_r AS (SELECT d.state, d.district, d.fips, d.name, e.year, e.emplvl
          FROM emp e JOIN dims d ON d.fips = e.area_fips WHERE e.year >= 2014),
gdp_r AS (SELECT d.state, d.district, d.fips, d.name, g.year, g.value AS gdp
          FROM gdp g JOIN dims d ON d.fips = g.geo_fips WHERE g.year >= 2017),
edu_r AS (SELECT d.state, d.district, d.fips, d.name, c.year, c.total_hsg, c.total_18up_pop
          FROM components c JOIN dims d ON d.fips = c.geoid),
keys AS (
    SELECT state, district, fips, name, year FROM ser
    UNION SELECT state, district, fips, name, year FROM emp_r
    UNION SELECT state, district, fips, name, year FROM gdp_r
    UNION SELECT state, district, fips, name, year FROM edu_r),
r AS (
    SELECT k.*, s.unemp, s.labf, s.mhinc, s.povp, s.pop,
           coalesce(s.has_unemp OR s.has_labf, FALSE) AS has_ur,
           coalesce(s.has_povp OR s.has_pop, FALSE) AS has_pov,
           coalesce(s.has_mhinc, FALSE) AS has_hhi, coalesce(s.has_pop, FALSE) AS has_pop,
           e.fips IS NOT NULL AS has_emp, g.fips IS NOT NULL AS has_gdp, u.fips IS NOT NULL AS has_edu,
           CAST(e.emplvl AS BIGINT) AS annual_avg_emplvl, g.gdp, u.total_hsg, u.total_18up_pop,
           CAST(round_even(s.pop * 1000, 0) AS BIGINT) AS county_population,
           (round_even((CAST(s.unemp AS DOUBLE) / nullif(CAST(s.labf AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_unemployment_rate,
           (round_even((CAST(s.povp AS DOUBLE) / nullif(CAST(round_even(s.pop * 1000, 0) AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_percent_in_pov,
           (round_even((CAST(u.total_hsg AS DOUBLE) / nullif(CAST(u.total_18up_pop AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_hsg
    FROM keys k
    LEFT JOIN ser s USING (fips, year)
    LEFT JOIN emp_r e USING (fips, year)
    LEFT JOIN gdp_r g USING (fips, year)
    LEFT JOIN edu_r u USING (fips, year)),
dist AS (
    SELECT state, district, year,
           (round_even((CAST(CASE WHEN count(CASE WHEN has_ur THEN 1 END) > 0 AND count(CASE WHEN has_ur THEN unemp END) = count(CASE WHEN has_ur THEN 1 END) THEN sum(CASE WHEN has_ur THEN unemp END) END AS DOUBLE) / nullif(CAST(CASE WHEN count(CASE WHEN has_ur THEN 1 END) > 0 AND count(CASE WHEN has_ur THEN labf END) = count(CASE WHEN has_ur THEN 1 END) THEN sum(CASE WHEN has_ur THEN labf END) END AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_ur,
           (round_even((CAST(CASE WHEN count(CASE WHEN has_pov THEN 1 END) > 0 AND count(CASE WHEN has_pov THEN povp END) = count(CASE WHEN has_pov THEN 1 END) THEN sum(CASE WHEN has_pov THEN povp END) END AS DOUBLE) / nullif(CAST(CASE WHEN count(CASE WHEN has_pov THEN 1 END) > 0 AND count(CASE WHEN has_pov THEN county_population END) = count(CASE WHEN has_pov THEN 1 END) THEN sum(CASE WHEN has_pov THEN county_population END) END AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_percent_in_pov,
           CASE WHEN count(CASE WHEN has_hhi THEN 1 END) > 0
                     AND count(CASE WHEN has_hhi THEN mhinc END) = count(CASE WHEN has_hhi THEN 1 END)
                THEN round_even(avg(CASE WHEN has_hhi THEN mhinc END), 0) END AS add_hhi,
           CASE WHEN count(CASE WHEN has_edu THEN 1 END) > 0 AND count(CASE WHEN has_edu THEN total_hsg END) = count(CASE WHEN has_edu THEN 1 END) THEN sum(CASE WHEN has_edu THEN total_hsg END) END AS add_total_hsg,
           CASE WHEN count(CASE WHEN has_edu THEN 1 END) > 0 AND count(CASE WHEN has_edu THEN total_18up_pop END) = count(CASE WHEN has_edu THEN 1 END) THEN sum(CASE WHEN has_edu THEN total_18up_pop END) END AS add_total_18up,
           (round_even((CAST(CASE WHEN count(CASE WHEN has_edu THEN 1 END) > 0 AND count(CASE WHEN has_edu THEN total_hsg END) = count(CASE WHEN has_edu THEN 1 END) THEN sum(CASE WHEN has_edu THEN total_hsg END) END AS DOUBLE) / nullif(CAST(CASE WHEN count(CASE WHEN has_edu THEN 1 END) > 0 AND count(CASE WHEN has_edu THEN total_18up_pop END) = count(CASE WHEN has_edu THEN 1 END) THEN sum(CASE WHEN has_edu THEN total_18up_pop END) END AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_hsg,
           CAST(CASE WHEN count(CASE WHEN has_emp THEN 1 END) > 0 AND count(CASE WHEN has_emp THEN annual_avg_emplvl END) = count(CASE WHEN has_emp THEN 1 END) THEN sum(CASE WHEN has_emp THEN annual_avg_emplvl END) END AS BIGINT) AS add_emp_lvl,
           CAST(CASE WHEN count(CASE WHEN has_pop THEN 1 END) > 0 AND count(CASE WHEN has_pop THEN county_population END) = count(CASE WHEN has_pop THEN 1 END) THEN sum(CASE WHEN has_pop THEN county_population END) END AS BIGINT) AS add_pop,
           CASE WHEN count(CASE WHEN has_gdp THEN 1 END) > 0 AND count(CASE WHEN has_gdp THEN gdp END) = count(CASE WHEN has_gdp THEN 1 END) THEN sum(CASE WHEN has_gdp THEN gdp END) END AS add_gdp_level
    FROM r WHERE district IS NOT NULL GROUP BY ALL)
SELECT make_date(r.year, 1, 1) AS date, r.name AS Name, r.district AS ADD, r.fips AS FIPS, r.state AS State,
       r.mhinc AS household_income, r.unemp AS num_unemployed, r.labf AS clf, r.povp AS ppl_pov,
       r.county_population, (round_even(((CAST(r.pop AS DOUBLE) - CAST(r9.pop AS DOUBLE)) / nullif(CAST(r9.pop AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS county_pop_change_10_yr_rounded,
       r9.county_population AS county_pop_lag_10yr,
       dc.add_pop, (round_even(((CAST(dc.add_pop AS DOUBLE) - CAST(d9.add_pop AS DOUBLE)) / nullif(CAST(d9.add_pop AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_pop_change_10_yr_rounded,
       r.total_hsg, r.total_18up_pop,
       (round_even(((CAST(r.annual_avg_emplvl AS DOUBLE) - CAST(r4.annual_avg_emplvl AS DOUBLE)) / nullif(CAST(r4.annual_avg_emplvl AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS county_emp_5_yr_rounded,
       r.annual_avg_emplvl, r4.annual_avg_emplvl AS county_emp_lag_5yr,
       dc.add_emp_lvl, (round_even(((CAST(dc.add_emp_lvl AS DOUBLE) - CAST(d4.add_emp_lvl AS DOUBLE)) / nullif(CAST(d4.add_emp_lvl AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_emp_chg_5_yr,
       r.gdp AS county_gdp_level, (round_even(((CAST(r.gdp AS DOUBLE) - CAST(r1.gdp AS DOUBLE)) / nullif(CAST(r1.gdp AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS county_gdp_growth, r1.gdp AS county_gdp_lag,
       r.co_unemployment_rate, r.co_percent_in_pov, r.co_hsg,
       (round_even(((CAST(r.mhinc AS DOUBLE) - CAST(r1.mhinc AS DOUBLE)) / nullif(CAST(r1.mhinc AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_hhi_chg,
       (round_even(((CAST(r.co_unemployment_rate AS DOUBLE) - CAST(r1.co_unemployment_rate AS DOUBLE)) / nullif(CAST(r1.co_unemployment_rate AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_ur_chg,
       (round_even(((CAST(r.co_percent_in_pov AS DOUBLE) - CAST(r1.co_percent_in_pov AS DOUBLE)) / nullif(CAST(r1.co_percent_in_pov AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_pov_chg,
       (round_even(((CAST(r.co_hsg AS DOUBLE) - CAST(r1.co_hsg AS DOUBLE)) / nullif(CAST(r1.co_hsg AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_hsg_chg,
       dc.add_hhi, dc.add_ur, dc.add_percent_in_pov, dc.add_total_hsg, dc.add_total_18up, dc.add_hsg,
       dc.add_gdp_level,
       (round_even(((CAST(dc.add_hhi AS DOUBLE) - CAST(d1.add_hhi AS DOUBLE)) / nullif(CAST(d1.add_hhi AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_hhi_chg,
       (round_even(((CAST(dc.add_ur AS DOUBLE) - CAST(d1.add_ur AS DOUBLE)) / nullif(CAST(d1.add_ur AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_ur_chg,
       (round_even(((CAST(dc.add_percent_in_pov AS DOUBLE) - CAST(d1.add_percent_in_pov AS DOUBLE)) / nullif(CAST(d1.add_percent_in_pov AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_pov_chg,
       (round_even(((CAST(dc.add_hsg AS DOUBLE) - CAST(d1.add_hsg AS DOUBLE)) / nullif(CAST(d1.add_hsg AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_hsg_chg,
       (round_even(((CAST(dc.add_gdp_level AS DOUBLE) - CAST(d1.add_gdp_level AS DOUBLE)) / nullif(CAST(d1.add_gdp_level AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_gdp_chg
FROM r
LEFT JOIN r r1 ON r1.fips = r.fips AND r1.year = r.year - 1
LEFT JOIN r r4 ON r4.fips = r.fips AND r4.year = r.year - 4
LEFT JOIN r r9 ON r9.fips = r.fips AND r9.year = r.year - 9
LEFT JOIN dist dc ON dc.state = r.state AND dc.district = r.district AND dc.year = r.year
LEFT JOIN dist d1 ON d1.state = r.state AND d1.district = r.district AND d1.year = r.year - 1
LEFT JOIN dist d4 ON d4.state = r.state AND d4.district = r.district AND d4.year = r.year - 4
LEFT JOIN dist d9 ON d9.state = r.state AND d9.district = r.district AND d9.year = r.year - 9
WHERE r.year >= 2017
