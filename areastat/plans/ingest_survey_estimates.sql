-- Typed survey estimates, one per geography, year and variable; negative margins cleared.
WITH r AS (
    SELECT trim(geoid) AS geoid, TRY_CAST(trim(year) AS INTEGER) AS year, trim(variable) AS variable,
           trim(name) AS name, estimate, CASE WHEN moe >= 0 THEN moe END AS moe
    FROM survey_estimates),
b AS (
    SELECT *, row_number() OVER (PARTITION BY geoid, year, variable
                                 ORDER BY estimate DESC NULLS LAST, moe DESC NULLS LAST, name DESC) AS rn
    FROM r)
SELECT geoid, year, variable, name, estimate, moe,
       CASE WHEN geoid = '1' THEN 'nation'
            WHEN regexp_full_match(geoid, '[0-9]{2}') THEN 'state'
            WHEN regexp_full_match(geoid, '[0-9]{5}') THEN 'county'
            ELSE 'other' END AS level
FROM b WHERE rn = 1
