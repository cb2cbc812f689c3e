-- Total employment of the nation and the states with a geography name; other areas get none.
WITH emp AS (
    SELECT trim(area_fips) AS area_fips, year, max(annual_avg_emplvl) AS emplvl
    FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A'
    GROUP BY 1, 2),
prefixes AS (SELECT substr(trim(fips), 1, 2) AS prefix, min(state) AS state FROM county_codes GROUP BY 1)
SELECT e.area_fips, e.year,
       CASE WHEN e.area_fips = 'US000' THEN 'United States' ELSE p.state END AS geography,
       e.emplvl AS annual_avg_emplvl
FROM emp e LEFT JOIN prefixes p
     ON regexp_full_match(e.area_fips, '[0-9]{2}000') AND p.prefix = substr(e.area_fips, 1, 2)
