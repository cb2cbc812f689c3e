-- County and district average employment and its change over four calendar years (read from 2014).
WITH emp AS (
    SELECT trim(area_fips) AS area_fips, year, max(annual_avg_emplvl) AS emplvl
    FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A'
    GROUP BY 1, 2),
counties AS (
    SELECT DISTINCT trim(fips) AS fips, trim(name) AS name, state FROM county_codes),
districts AS (
    SELECT state, trim(name) AS name, min(district) AS district FROM district_members GROUP BY 1, 2),
dims AS (
    SELECT c.fips, c.name, c.state, d.district FROM counties c LEFT JOIN districts d USING (state, name)),
r AS (
    SELECT d.state, d.district, d.fips, d.name, e.year, e.emplvl AS annual_avg_emplvl
    FROM emp e JOIN dims d ON d.fips = e.area_fips WHERE e.year >= 2014),
dist AS (
    SELECT state, district, year, CAST(CASE WHEN count(CASE WHEN TRUE THEN 1 END) > 0 AND count(CASE WHEN TRUE THEN annual_avg_emplvl END) = count(CASE WHEN TRUE THEN 1 END) THEN sum(CASE WHEN TRUE THEN annual_avg_emplvl END) END AS BIGINT) AS add_emp_lvl
    FROM r WHERE district IS NOT NULL GROUP BY ALL)
SELECT r.state, r.fips, r.name, r.district, make_date(r.year, 1, 1) AS date,
       r.annual_avg_emplvl, rp.annual_avg_emplvl AS county_emp_lag_5yr,
       (round_even(((CAST(r.annual_avg_emplvl AS DOUBLE) - CAST(rp.annual_avg_emplvl AS DOUBLE)) / nullif(CAST(rp.annual_avg_emplvl AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS county_emp_5_yr_rounded,
       dc.add_emp_lvl, (round_even(((CAST(dc.add_emp_lvl AS DOUBLE) - CAST(dp.add_emp_lvl AS DOUBLE)) / nullif(CAST(dp.add_emp_lvl AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_emp_chg_5_yr
FROM r
LEFT JOIN r rp ON rp.fips = r.fips AND rp.year = r.year - 4
LEFT JOIN dist dc ON dc.state = r.state AND dc.district = r.district AND dc.year = r.year
LEFT JOIN dist dp ON dp.state = r.state AND dp.district = r.district AND dp.year = r.year - 4
WHERE r.year >= 2017
