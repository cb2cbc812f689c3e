-- Each county's series ids from the code templates, flagged when in the catalog.
WITH c AS (SELECT trim(fips) AS fips, trim(name) AS name, state FROM county_codes),
abbr AS (SELECT state, trim(name) AS name, min(abbreviation) AS abbreviation FROM county_abbrevs GROUP BY 1, 2),
ids AS (
    SELECT fips, 'MHINC' AS measure, 'MHINC' || fips || 'A' AS series_id FROM c
    UNION ALL SELECT fips, 'UNEMP', 'UNEMP' || fips || 'A' FROM c
    UNION ALL SELECT fips, 'LABF', 'LABF' || fips || 'A' FROM c
    UNION ALL SELECT fips, 'POVP', 'POVP' || fips || 'A' FROM c
    UNION ALL SELECT c.fips, 'POP', c.state || a.abbreviation || 'POP' FROM c LEFT JOIN abbr a USING (state, name))
SELECT i.fips, i.measure, i.series_id,
       coalesce(i.series_id IN (SELECT series_id FROM series_catalog), FALSE) AS in_catalog
FROM ids i
