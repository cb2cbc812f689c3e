WITH saved AS (SELECT DISTINCT series_id, fetched_at, source_file, CASE WHEN json_valid(body) THEN body::JSON END AS body
               FROM series_responses),
seen AS (SELECT series_id, CAST(body->>'realtime_start' AS DATE) AS vintage_date, fetched_at, source_file,
                unnest(CAST(body->'observations' AS JSON[])) AS o
         FROM saved WHERE json_type(body) = 'OBJECT' AND json_type(body->'observations') = 'ARRAY'
                      AND body->>'realtime_start' IS NOT NULL),
typed AS (SELECT series_id, vintage_date, TRY_CAST(o->>'date' AS DATE) AS date, trim(o->>'value') AS said, fetched_at, source_file
          FROM seen)
SELECT series_id, vintage_date, date, TRY_CAST(said AS DOUBLE) AS value, fetched_at
FROM typed WHERE date IS NOT NULL AND (said IS NULL OR said IN ('', '.') OR TRY_CAST(said AS DOUBLE) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY series_id, vintage_date, date ORDER BY fetched_at DESC, source_file DESC) = 1
