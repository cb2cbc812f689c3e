-- Total-employment rows joined to themselves on every column, null equal to null.
WITH e AS (
    SELECT area_fips, year, annual_avg_emplvl FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A')
SELECT a.area_fips, a.year, a.annual_avg_emplvl
FROM e a JOIN e b ON a.area_fips IS NOT DISTINCT FROM b.area_fips AND a.year IS NOT DISTINCT FROM b.year
     AND a.annual_avg_emplvl IS NOT DISTINCT FROM b.annual_avg_emplvl
