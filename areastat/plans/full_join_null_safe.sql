-- Annual unemployed and labour force by area and date, full outer join with null keys matching.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
l AS (SELECT c.geo_fips, v.date, v.value AS unemployed FROM cur v JOIN series_catalog c USING (series_id)
      WHERE c.measure = 'UNEMP' AND c.frequency = 'A'),
r AS (SELECT c.geo_fips, v.date, v.value AS labor_force FROM cur v JOIN series_catalog c USING (series_id)
      WHERE c.measure = 'LABF' AND c.frequency = 'A')
SELECT coalesce(l.geo_fips, r.geo_fips) AS geo_fips, coalesce(l.date, r.date) AS date, l.unemployed, r.labor_force
FROM l FULL OUTER JOIN r ON l.geo_fips IS NOT DISTINCT FROM r.geo_fips AND l.date IS NOT DISTINCT FROM r.date
