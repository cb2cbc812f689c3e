-- Schooling-variable rows of the survey years 2015 to 2023, tagged with the year.
SELECT CAST(TRY_CAST(trim(year) AS INTEGER) AS VARCHAR) AS tag, geoid, name, variable, estimate, moe
FROM survey_estimates
WHERE variable IN ('S1501_C01_001', 'S1501_C01_003', 'S1501_C01_004', 'S1501_C01_005', 'S1501_C01_006',
                   'S1501_C01_009', 'S1501_C01_010', 'S1501_C01_011', 'S1501_C01_012', 'S1501_C01_013')
  AND TRY_CAST(trim(year) AS INTEGER) BETWEEN 2015 AND 2023
