-- Weekly claims with the mean of this week and the three weeks before.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
c AS (SELECT date, value FROM cur WHERE series_id = 'ICLAIMSUS000W')
SELECT a.date, a.value AS claims, (a.value + b.value + d.value + e.value) / 4.0 AS avg_4wk
FROM c a
LEFT JOIN c b ON b.date = a.date - 7
LEFT JOIN c d ON d.date = a.date - 14
LEFT JOIN c e ON e.date = a.date - 21
