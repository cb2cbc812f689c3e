-- Relative change over 9 calendar years of every annual POP series, not annualised.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
m AS (
    SELECT v.series_id, v.date, v.value FROM cur v JOIN series_catalog c USING (series_id)
    WHERE c.measure = 'POP' AND c.frequency = 'A')
SELECT a.series_id, a.date, a.value, b.value AS prior, (round_even(((CAST(a.value AS DOUBLE) - CAST(b.value AS DOUBLE)) / nullif(CAST(b.value AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS change_pct
FROM m a LEFT JOIN m b ON b.series_id = a.series_id
     AND (year(b.date) * 10000 + month(b.date) * 100 + day(b.date)) = (year(a.date) * 10000 + month(a.date) * 100 + day(a.date)) - 90000
