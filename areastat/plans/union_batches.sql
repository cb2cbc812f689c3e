-- Total-employment rows of the years 2014 to 2023, repeats kept.
SELECT area_fips, own_code, year, annual_avg_emplvl
FROM employment_counts
WHERE year BETWEEN 2014 AND 2023 AND own_code = 0 AND trim(industry_code) = '10'
