-- One row per area and date with one column per annual measure.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
m AS (SELECT c.geo_fips, v.date, c.measure, v.value FROM cur v JOIN series_catalog c USING (series_id)
      WHERE c.frequency = 'A' AND c.measure IN ('UNEMP', 'LABF', 'MHINC', 'POVP', 'POP'))
SELECT geo_fips, date,
       max(CASE WHEN measure = 'UNEMP' THEN value END) AS UNEMP,
       max(CASE WHEN measure = 'LABF' THEN value END) AS LABF,
       max(CASE WHEN measure = 'MHINC' THEN value END) AS MHINC,
       max(CASE WHEN measure = 'POVP' THEN value END) AS POVP,
       max(CASE WHEN measure = 'POP' THEN value END) AS POP
FROM m GROUP BY geo_fips, date
