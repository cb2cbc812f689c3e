WITH o AS (SELECT o.series_id, c.geo_fips, o.date, TRY_CAST(trim(o.value) AS DOUBLE) AS value
           FROM series_observations o JOIN series_catalog c USING (series_id)
           WHERE c.measure = 'URATE' AND c.frequency = 'M' AND c.seasonal_adjustment = 'Not Seasonally Adjusted'
           QUALIFY row_number() OVER (PARTITION BY o.series_id, o.date ORDER BY o.vintage_date DESC, o.fetched_at DESC) = 1),
t AS (SELECT a.series_id, a.geo_fips, a.date, a.value,
             CASE WHEN count(b.value) = 13
                  THEN sum(b.value * CASE WHEN abs(datediff('month', a.date, b.date)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
      FROM o a JOIN o b ON a.series_id = b.series_id AND abs(datediff('month', a.date, b.date)) <= 6 GROUP BY ALL),
raw AS (SELECT series_id, month(date) AS m, avg(value / nullif(trend, 0)) AS f FROM t GROUP BY ALL),
f AS (SELECT series_id, m, f / nullif(avg(f) OVER s, 0) AS factor, count(f) OVER s AS n
      FROM raw WINDOW s AS (PARTITION BY series_id))
SELECT t.series_id, geo_fips, date, value, trend, CASE WHEN n = 12 THEN factor END AS seasonal_factor,
       value / nullif(CASE WHEN n = 12 THEN factor END, 0) AS adjusted
FROM t JOIN f ON f.series_id = t.series_id AND f.m = month(t.date)
