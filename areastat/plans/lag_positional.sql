-- Value of each annual POP series 9 rows earlier in date order.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
m AS (
    SELECT v.series_id, v.date, v.value FROM cur v JOIN series_catalog c USING (series_id)
    WHERE c.measure = 'POP' AND c.frequency = 'A')
SELECT series_id, date, value, lag(value, 9) OVER (PARTITION BY series_id ORDER BY date) AS prior_value
FROM m
