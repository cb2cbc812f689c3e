-- The county dimension: code, name, state, series abbreviation, district and population series id.
WITH counties AS (
    SELECT DISTINCT trim(fips) AS fips, trim(name) AS name, state FROM county_codes),
districts AS (
    SELECT state, trim(name) AS name, min(district) AS district FROM district_members GROUP BY 1, 2),
dims AS (
    SELECT c.fips, c.name, c.state, d.district FROM counties c LEFT JOIN districts d USING (state, name)),
abbr AS (SELECT state, trim(name) AS name, min(abbreviation) AS abbreviation FROM county_abbrevs GROUP BY 1, 2)
SELECT d.fips, d.name, d.state, a.abbreviation, d.district, d.state || a.abbreviation || 'POP' AS population_series_id
FROM dims d LEFT JOIN abbr a USING (state, name)
