-- Typed employment rows, one per area, ownership, industry, year and period.
WITH r AS (
    SELECT trim(area_fips) AS area_fips, own_code, trim(industry_code) AS industry_code, year,
           upper(trim(qtr)) AS qtr,
           CASE WHEN trim(disclosure_code) = '' THEN NULL ELSE trim(disclosure_code) END AS disclosure_code,
           annual_avg_estabs, annual_avg_emplvl, total_annual_wages
    FROM employment_counts),
b AS (
    SELECT *, row_number() OVER (PARTITION BY area_fips, own_code, industry_code, year, qtr
                                 ORDER BY annual_avg_emplvl DESC NULLS LAST, annual_avg_estabs DESC NULLS LAST,
                                          total_annual_wages DESC NULLS LAST, disclosure_code DESC NULLS LAST) AS rn
    FROM r)
SELECT area_fips, own_code, industry_code, year, qtr, disclosure_code, annual_avg_estabs, annual_avg_emplvl,
       total_annual_wages,
       CASE WHEN area_fips = 'US000' THEN 'nation'
            WHEN regexp_full_match(area_fips, '[0-9]{2}000') THEN 'state'
            WHEN regexp_full_match(area_fips, 'C[0-9]{4}') THEN 'metro'
            WHEN regexp_full_match(area_fips, '[0-9]{5}') THEN 'county'
            ELSE 'other' END AS area_type
FROM b WHERE rn = 1
