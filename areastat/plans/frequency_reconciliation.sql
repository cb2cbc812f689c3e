-- Annual series values beside the mean of the same measure's monthly series (complete years).
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
a AS (SELECT c.geo_fips, c.measure, year(v.date) AS year, v.series_id AS annual_series_id, v.value AS annual_value
      FROM cur v JOIN series_catalog c USING (series_id)
      WHERE c.frequency = 'A' AND month(v.date) = 1 AND day(v.date) = 1),
m0 AS (SELECT c.geo_fips, c.measure, v.series_id, year(v.date) AS year,
              CAST(count(DISTINCT CASE WHEN v.value IS NOT NULL THEN date_trunc('month', v.date) END) AS INTEGER) AS months,
              CAST(sum(CAST(v.value AS DECIMAL(38,10))) AS DOUBLE) / nullif(CAST(count(v.value) AS DOUBLE), 0) AS mean
       FROM cur v JOIN series_catalog c USING (series_id)
       WHERE c.frequency = 'M' GROUP BY ALL),
m AS (SELECT geo_fips, measure, year, series_id AS monthly_series_id,
             CASE WHEN months >= 12 THEN mean END AS monthly_mean, months FROM m0)
SELECT a.geo_fips, a.measure, a.year, a.annual_series_id, m.monthly_series_id, a.annual_value, m.monthly_mean,
       m.months, a.annual_value - m.monthly_mean AS difference,
       (round_even((CAST(a.annual_value - m.monthly_mean AS DOUBLE) / nullif(CAST(m.monthly_mean AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS difference_pct
FROM a JOIN m USING (geo_fips, measure, year)
WHERE m.monthly_mean IS NOT NULL
