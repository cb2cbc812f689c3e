-- Counties in no district, unknown district members and counties in two districts.
WITH c AS (SELECT DISTINCT state, trim(name) AS name FROM county_codes),
m AS (SELECT DISTINCT state, trim(name) AS name, district FROM district_members),
multi AS (SELECT state, name FROM m WHERE (state, name) IN (SELECT state, name FROM c)
          GROUP BY 1, 2 HAVING count(DISTINCT district) > 1)
SELECT 'no_district' AS kind, c.state, c.name, CAST(NULL AS VARCHAR) AS district
FROM c WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.state = c.state AND m.name = c.name)
UNION ALL
SELECT 'unknown_member', m.state, m.name, m.district
FROM m WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.state = m.state AND c.name = m.name)
UNION ALL
SELECT 'multiple_districts', m.state, m.name, m.district
FROM m JOIN multi USING (state, name)
