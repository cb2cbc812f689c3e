-- Four-year employment change of every area in the employment file.
WITH emp AS (
    SELECT trim(area_fips) AS area_fips, year, max(annual_avg_emplvl) AS emplvl
    FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A'
    GROUP BY 1, 2)
SELECT a.area_fips, a.year, CASE WHEN a.area_fips = 'US000' THEN 'nation'
                WHEN regexp_full_match(a.area_fips, '[0-9]{2}000') THEN 'state'
                WHEN regexp_full_match(a.area_fips, 'C[0-9]{4}') THEN 'metro'
                ELSE 'county' END AS area_type,
       a.emplvl, b.emplvl AS emplvl_lag4, (round_even(((CAST(a.emplvl AS DOUBLE) - CAST(b.emplvl AS DOUBLE)) / nullif(CAST(b.emplvl AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS change_4yr
FROM emp a LEFT JOIN emp b ON b.area_fips = a.area_fips AND b.year = a.year - 4
