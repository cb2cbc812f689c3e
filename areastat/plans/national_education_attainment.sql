-- Nation and state share of adults with at least high school, unrounded, with its change.
WITH survey AS (
    SELECT trim(geoid) AS geoid, CAST(trim(year) AS INTEGER) AS year, trim(variable) AS variable, estimate
    FROM survey_estimates),
components AS (
    SELECT geoid, year, max(CASE WHEN variable = 'S1501_C01_003' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_004' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_005' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_009' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_010' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_011' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_012' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_013' THEN estimate END) AS total_hsg,
           max(CASE WHEN variable = 'S1501_C01_001' THEN estimate END) + max(CASE WHEN variable = 'S1501_C01_006' THEN estimate END) AS total_18up_pop
    FROM survey GROUP BY geoid, year),
s AS (SELECT *, 100.0 * total_hsg / nullif(total_18up_pop, 0) AS hsg_share FROM components
      WHERE geoid = '1' OR regexp_full_match(geoid, '[0-9]{2}'))
SELECT a.geoid, a.year, a.total_hsg, a.total_18up_pop, a.hsg_share,
       (round_even(((CAST(a.hsg_share AS DOUBLE) - CAST(b.hsg_share AS DOUBLE)) / nullif(CAST(b.hsg_share AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS hsg_chg
FROM s a LEFT JOIN s b ON b.geoid = a.geoid AND b.year = a.year - 1
