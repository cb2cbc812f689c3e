-- Adults with high school or more and all adults per area and year.
WITH survey AS (
    SELECT trim(geoid) AS geoid, CAST(trim(year) AS INTEGER) AS year, trim(variable) AS variable, estimate
    FROM survey_estimates),
components AS (
    SELECT geoid, year, max(CASE WHEN variable = 'S1501_C01_003' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_004' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_005' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_009' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_010' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_011' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_012' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_013' THEN estimate END) AS total_hsg,
           max(CASE WHEN variable = 'S1501_C01_001' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_006' THEN estimate END) AS total_18up_pop
    FROM survey GROUP BY geoid, year)
SELECT geoid, year, total_hsg, total_18up_pop FROM components
