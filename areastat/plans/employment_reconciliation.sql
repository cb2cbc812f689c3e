-- Each state's published employment beside the sum of its counties.
WITH e AS (
    SELECT DISTINCT trim(area_fips) AS area_fips, year, trim(disclosure_code) AS disclosure, annual_avg_emplvl
    FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A'),
k AS (
    SELECT *, regexp_full_match(area_fips, '[0-9]{2}000') AS is_state FROM e
    WHERE regexp_full_match(area_fips, '[0-9]{5}'))
SELECT substr(area_fips, 1, 2) AS state_code, year,
       max(CASE WHEN is_state THEN annual_avg_emplvl END) AS state_emplvl,
       count(CASE WHEN NOT is_state THEN 1 END) AS counties,
       count(CASE WHEN NOT is_state AND disclosure = 'N' THEN 1 END) AS suppressed,
       CAST(sum(CASE WHEN NOT is_state THEN annual_avg_emplvl END) AS BIGINT) AS county_sum,
       max(CASE WHEN is_state THEN annual_avg_emplvl END)
         - CAST(sum(CASE WHEN NOT is_state THEN annual_avg_emplvl END) AS BIGINT) AS difference
FROM k GROUP BY 1, 2
