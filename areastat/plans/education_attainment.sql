-- Share of adults 18 and over with at least high school, for every county and district, with its change.
WITH survey AS (
    SELECT trim(geoid) AS geoid, CAST(trim(year) AS INTEGER) AS year, trim(variable) AS variable, estimate
    FROM survey_estimates),
components AS (
    SELECT geoid, year, max(CASE WHEN variable = 'S1501_C01_003' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_004' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_005' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_009' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_010' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_011' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_012' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_013' THEN estimate END) AS total_hsg,
           max(CASE WHEN variable = 'S1501_C01_001' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_006' THEN estimate END) AS total_18up_pop
    FROM survey GROUP BY geoid, year),
counties AS (
    SELECT DISTINCT trim(fips) AS fips, trim(name) AS name, state FROM county_codes),
districts AS (
    SELECT state, trim(name) AS name, min(district) AS district FROM district_members GROUP BY 1, 2),
dims AS (
    SELECT c.fips, c.name, c.state, d.district FROM counties c LEFT JOIN districts d USING (state, name)),
r0 AS (
    SELECT d.state, d.district, d.fips, d.name, c.year, c.total_hsg, c.total_18up_pop
    FROM components c JOIN dims d ON d.fips = c.geoid),
r AS (SELECT *, (round_even((CAST(total_hsg AS DOUBLE) / nullif(CAST(total_18up_pop AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_hsg FROM r0),
dist AS (
    SELECT state, district, year,
           CASE WHEN count(CASE WHEN TRUE THEN 1 END) > 0 AND count(CASE WHEN TRUE THEN total_hsg END) = count(CASE WHEN TRUE THEN 1 END) THEN sum(CASE WHEN TRUE THEN total_hsg END) END AS add_total_hsg, CASE WHEN count(CASE WHEN TRUE THEN 1 END) > 0 AND count(CASE WHEN TRUE THEN total_18up_pop END) = count(CASE WHEN TRUE THEN 1 END) THEN sum(CASE WHEN TRUE THEN total_18up_pop END) END AS add_total_18up
    FROM r WHERE district IS NOT NULL GROUP BY ALL),
dist2 AS (SELECT *, (round_even((CAST(add_total_hsg AS DOUBLE) / nullif(CAST(add_total_18up AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_hsg FROM dist)
SELECT r.state, r.fips, r.name, r.district, make_date(r.year, 1, 1) AS date,
       r.total_hsg, r.total_18up_pop, r.co_hsg, (round_even(((CAST(r.co_hsg AS DOUBLE) - CAST(rp.co_hsg AS DOUBLE)) / nullif(CAST(rp.co_hsg AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS co_hsg_chg,
       dc.add_total_hsg, dc.add_total_18up, dc.add_hsg, (round_even(((CAST(dc.add_hsg AS DOUBLE) - CAST(dp.add_hsg AS DOUBLE)) / nullif(CAST(dp.add_hsg AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_hsg_chg
FROM r
LEFT JOIN r rp ON rp.fips = r.fips AND rp.year = r.year - 1
LEFT JOIN dist2 dc ON dc.state = r.state AND dc.district = r.district AND dc.year = r.year
LEFT JOIN dist2 dp ON dp.state = r.state AND dp.district = r.district AND dp.year = r.year - 1
WHERE r.year >= 2017
