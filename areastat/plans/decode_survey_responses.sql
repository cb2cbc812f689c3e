WITH saved AS (SELECT DISTINCT CAST(year AS INT) AS year, fetched_at, source_file,
                      CASE WHEN json_valid(body) THEN body::JSON END AS body FROM survey_responses),
answers AS (SELECT year, fetched_at, source_file, CAST(body AS VARCHAR[][]) AS t FROM saved WHERE json_type(body) = 'ARRAY'),
areas AS (SELECT year, fetched_at, source_file, t[1] AS header, unnest(t[2:]) AS area FROM answers),
cells AS (SELECT year, fetched_at, source_file, area[list_position(header, 'NAME')] AS name,
                 CASE WHEN list_contains(header, 'us') THEN '1'
                      ELSE area[list_position(header, 'state')] || coalesce(area[list_position(header, 'county')], '') END AS geoid,
                 unnest(header) AS code, unnest(area) AS said FROM areas),
long AS (SELECT geoid, year, code[:-2] AS variable, fetched_at, source_file, trim(max(name)) AS name,
                max(CASE WHEN code[-1] = 'E' THEN TRY_CAST(said AS DOUBLE) END) AS estimate,
                max(CASE WHEN code[-1] = 'M' AND TRY_CAST(said AS DOUBLE) >= 0 THEN TRY_CAST(said AS DOUBLE) END) AS moe
         FROM cells WHERE code NOT IN ('NAME', 'state', 'county', 'us') GROUP BY ALL)
SELECT geoid, year, variable, name, estimate, moe FROM long
QUALIFY row_number() OVER (PARTITION BY geoid, year, variable ORDER BY fetched_at DESC, source_file DESC) = 1
