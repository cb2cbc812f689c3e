-- Employment rows whose digit-only area code lies in 21001..21999; repeats kept.
SELECT area_fips, own_code, industry_code, year, annual_avg_emplvl
FROM employment_counts
WHERE regexp_full_match(trim(area_fips), '[0-9]+')
  AND TRY_CAST(trim(area_fips) AS DECIMAL(38,0)) BETWEEN 21001 AND 21999
