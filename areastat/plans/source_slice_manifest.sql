-- Saved employment file slices by year, period and industry, with path and size.
SELECT year, lower(trim(qtr)) AS qtr, trim(industry_code) AS industry_code,
       'qcew/' || year || '/' || lower(trim(qtr)) || '/industry/' || trim(industry_code) || '.csv' AS path,
       count(*) AS row_count, count(DISTINCT trim(area_fips)) AS areas
FROM employment_counts GROUP BY 1, 2, 3
