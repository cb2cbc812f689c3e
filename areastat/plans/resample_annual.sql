-- Monthly series averaged into calendar years; years with fewer than 12 months stay empty.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
m AS (SELECT v.series_id, v.date, v.value FROM cur v JOIN series_catalog c USING (series_id)
      WHERE c.frequency = 'M'),
y AS (SELECT series_id, year(date) AS year,
             CAST(count(DISTINCT CASE WHEN value IS NOT NULL THEN date_trunc('month', date) END) AS INTEGER) AS observations,
             CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) / nullif(CAST(count(value) AS DOUBLE), 0) AS mean
      FROM m GROUP BY 1, 2)
SELECT series_id, make_date(year, 1, 1) AS date, CASE WHEN observations >= 12 THEN mean END AS annual_mean,
       observations
FROM y
