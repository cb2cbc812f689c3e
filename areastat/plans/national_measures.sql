-- Yearly national indicator table.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
ann AS (
    SELECT year(date) AS year, series_id AS item, value FROM cur
    WHERE series_id IN ('MHINCUS000A', 'POVRUS000A') AND month(date) = 1 AND day(date) = 1 AND year(date) >= 2008),
mon AS (
    SELECT year(date) AS year, series_id AS item,
           CASE WHEN count(DISTINCT CASE WHEN value IS NOT NULL THEN month(date) END) = 12 AND count(*) = 12
                THEN CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) / nullif(CAST(count(value) AS DOUBLE), 0) END AS value
    FROM cur WHERE series_id IN ('URATEUS000M', 'POPUS000M') AND year(date) >= 2008
    GROUP BY 1, 2),
survey AS (
    SELECT trim(geoid) AS geoid, CAST(trim(year) AS INTEGER) AS year, trim(variable) AS variable, estimate
    FROM survey_estimates),
components AS (
    SELECT geoid, year, max(CASE WHEN variable = 'S1501_C01_003' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_004' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_005' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_009' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_010' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_011' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_012' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_013' THEN estimate END) AS total_hsg,
           max(CASE WHEN variable = 'S1501_C01_001' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_006' THEN estimate END) AS total_18up_pop
    FROM survey GROUP BY geoid, year),
edu AS (SELECT year, total_hsg, total_18up_pop FROM components WHERE geoid = '1'),
emp AS (
    SELECT trim(area_fips) AS area_fips, year, max(annual_avg_emplvl) AS emplvl
    FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A'
    GROUP BY 1, 2),
gdp AS (
    SELECT TRY_CAST(trim(TimePeriod) AS INTEGER) AS year, max(CASE WHEN regexp_full_match(replace(trim(DataValue), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(trim(DataValue), ',', '') AS DOUBLE) END) AS value
    FROM gdp_national WHERE trim(LineNumber) = '1' GROUP BY 1),
long AS (
    SELECT * FROM ann UNION ALL SELECT * FROM mon
    UNION ALL SELECT year, 'total_hsg', total_hsg FROM edu
    UNION ALL SELECT year, 'total_18up_pop', total_18up_pop FROM edu
    UNION ALL SELECT year, 'emp', CAST(emplvl AS DOUBLE) FROM emp WHERE area_fips = 'US000' AND year >= 2014
    UNION ALL SELECT year, 'gdp', value FROM gdp WHERE year >= 2017),
w0 AS (
    SELECT year,
           max(CASE WHEN item = 'MHINCUS000A' THEN value END) AS income,
           max(CASE WHEN item = 'URATEUS000M' THEN value END) AS urate,
           max(CASE WHEN item = 'POVRUS000A' THEN value END) AS povr,
           max(CASE WHEN item = 'POPUS000M' THEN value END) AS pop,
           max(CASE WHEN item = 'total_hsg' THEN value END) AS total_hsg,
           max(CASE WHEN item = 'total_18up_pop' THEN value END) AS total_18up_pop,
           max(CASE WHEN item = 'emp' THEN value END) AS emp,
           max(CASE WHEN item = 'gdp' THEN value END) AS gdp
    FROM long GROUP BY year),
w AS (SELECT *, 100.0 * total_hsg / nullif(total_18up_pop, 0) AS us_hsg FROM w0)
SELECT make_date(a.year, 1, 1) AS date, 'United States' AS name,
       a.income AS us_median_household_income, a.urate AS us_unemployment_rate, a.povr AS us_poverty_rate,
       (round_even(((CAST(a.pop AS DOUBLE) - CAST(p9.pop AS DOUBLE)) / nullif(CAST(p9.pop AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS us_pop_change_10yr,
       (round_even(((CAST(a.income AS DOUBLE) - CAST(p1.income AS DOUBLE)) / nullif(CAST(p1.income AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS us_hhi_chg,
       (round_even(((CAST(a.urate AS DOUBLE) - CAST(p1.urate AS DOUBLE)) / nullif(CAST(p1.urate AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS us_ur_chg,
       (round_even(((CAST(a.povr AS DOUBLE) - CAST(p1.povr AS DOUBLE)) / nullif(CAST(p1.povr AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS us_pov_chg,
       a.total_hsg, a.total_18up_pop, a.us_hsg,
       (round_even(((CAST(a.emp AS DOUBLE) - CAST(p4.emp AS DOUBLE)) / nullif(CAST(p4.emp AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS us_emp_change_5yr,
       a.gdp AS us_gdp_thousands,
       (round_even(((CAST(a.gdp AS DOUBLE) - CAST(p1.gdp AS DOUBLE)) / nullif(CAST(p1.gdp AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS us_gdp_growth,
       (round_even(((CAST(a.us_hsg AS DOUBLE) - CAST(p1.us_hsg AS DOUBLE)) / nullif(CAST(p1.us_hsg AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS us_hsg_chg
FROM w a
LEFT JOIN w p1 ON p1.year = a.year - 1
LEFT JOIN w p4 ON p4.year = a.year - 4
LEFT JOIN w p9 ON p9.year = a.year - 9
WHERE a.year >= 2017
