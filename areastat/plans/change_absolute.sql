-- One-year difference in total employment of every area, in whole persons.
WITH emp AS (
    SELECT trim(area_fips) AS area_fips, year, max(annual_avg_emplvl) AS emplvl
    FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A'
    GROUP BY 1, 2)
SELECT a.area_fips, a.year, a.emplvl, CAST(round_even(a.emplvl - b.emplvl, 0) AS BIGINT) AS change_abs
FROM emp a LEFT JOIN emp b ON b.area_fips = a.area_fips AND b.year = a.year - 1
