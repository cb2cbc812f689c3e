-- Every county measure from all four sources by year, in long form.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
counties AS (SELECT DISTINCT trim(fips) AS fips, state FROM county_codes),
annual AS (
    SELECT c.geo_fips AS fips, c.measure, year(v.date) AS year, v.value
    FROM cur v JOIN series_catalog c USING (series_id)
    WHERE c.frequency = 'A' AND c.measure IN ('UNEMP', 'LABF', 'MHINC', 'POVP', 'POP') AND month(v.date) = 1 AND day(v.date) = 1),
series_part AS (
    SELECT fips, year, measure, 'series' AS source, max(value) AS value FROM annual GROUP BY 1, 2, 3),
emp AS (
    SELECT trim(area_fips) AS area_fips, year, max(annual_avg_emplvl) AS emplvl
    FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A'
    GROUP BY 1, 2),
emp_part AS (SELECT area_fips AS fips, year, 'EMPLVL' AS measure, 'employment' AS source,
                    CAST(emplvl AS DOUBLE) AS value FROM emp),
survey AS (
    SELECT trim(geoid) AS geoid, CAST(trim(year) AS INTEGER) AS year, trim(variable) AS variable, estimate
    FROM survey_estimates),
components AS (
    SELECT geoid, year, max(CASE WHEN variable = 'S1501_C01_003' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_004' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_005' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_009' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_010' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_011' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_012' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_013' THEN estimate END) AS total_hsg,
           max(CASE WHEN variable = 'S1501_C01_001' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_006' THEN estimate END) AS total_18up_pop
    FROM survey GROUP BY geoid, year),
survey_part AS (
    SELECT geoid AS fips, year, 'HSG' AS measure, 'survey' AS source, total_hsg AS value FROM components
    UNION ALL
    SELECT geoid, year, 'ADULTS', 'survey', total_18up_pop FROM components),
gdp AS (
    SELECT trim(GeoFips) AS geo_fips, TRY_CAST(trim(TimePeriod) AS INTEGER) AS year, max(CASE WHEN regexp_full_match(replace(trim(DataValue), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(trim(DataValue), ',', '') AS DOUBLE) END) AS value
    FROM gdp_regional WHERE trim(Code) = 'CAGDP2-1' GROUP BY 1, 2),
gdp_part AS (SELECT geo_fips AS fips, year, 'GDP' AS measure, 'gdp' AS source, value FROM gdp),
long AS (
    SELECT p.*, c.state FROM (
        SELECT * FROM series_part UNION ALL SELECT * FROM emp_part
        UNION ALL SELECT * FROM survey_part UNION ALL SELECT * FROM gdp_part) p
    JOIN counties c USING (fips))
SELECT fips, year, measure, source, value FROM long
