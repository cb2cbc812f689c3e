-- County and district GDP level and growth from the year before (read from 2017).
WITH gdp AS (
    SELECT trim(GeoFips) AS geo_fips, TRY_CAST(trim(TimePeriod) AS INTEGER) AS year, max(CASE WHEN regexp_full_match(replace(trim(DataValue), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(trim(DataValue), ',', '') AS DOUBLE) END) AS value
    FROM gdp_regional WHERE trim(Code) = 'CAGDP2-1' GROUP BY 1, 2),
counties AS (
    SELECT DISTINCT trim(fips) AS fips, trim(name) AS name, state FROM county_codes),
districts AS (
    SELECT state, trim(name) AS name, min(district) AS district FROM district_members GROUP BY 1, 2),
dims AS (
    SELECT c.fips, c.name, c.state, d.district FROM counties c LEFT JOIN districts d USING (state, name)),
r AS (
    SELECT d.state, d.district, d.fips, d.name, g.year, g.value AS county_gdp_level
    FROM gdp g JOIN dims d ON d.fips = g.geo_fips WHERE g.year >= 2017),
dist AS (
    SELECT state, district, year, CASE WHEN count(CASE WHEN TRUE THEN 1 END) > 0 AND count(CASE WHEN TRUE THEN county_gdp_level END) = count(CASE WHEN TRUE THEN 1 END) THEN sum(CASE WHEN TRUE THEN county_gdp_level END) END AS add_gdp_level
    FROM r WHERE district IS NOT NULL GROUP BY ALL)
SELECT r.state, r.fips, r.name, r.district, make_date(r.year, 1, 1) AS date,
       r.county_gdp_level, rp.county_gdp_level AS county_gdp_lag,
       (round_even(((CAST(r.county_gdp_level AS DOUBLE) - CAST(rp.county_gdp_level AS DOUBLE)) / nullif(CAST(rp.county_gdp_level AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS county_gdp_growth,
       dc.add_gdp_level, (round_even(((CAST(dc.add_gdp_level AS DOUBLE) - CAST(dp.add_gdp_level AS DOUBLE)) / nullif(CAST(dp.add_gdp_level AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_gdp_chg
FROM r
LEFT JOIN r rp ON rp.fips = r.fips AND rp.year = r.year - 1
LEFT JOIN dist dc ON dc.state = r.state AND dc.district = r.district AND dc.year = r.year
LEFT JOIN dist dp ON dp.state = r.state AND dp.district = r.district AND dp.year = r.year - 1
WHERE r.year >= 2017
