-- Latest published value of every series period, with the number of revisions.
WITH cur AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date, fetched_at
    FROM (SELECT *, row_number() OVER (PARTITION BY series_id, date
                                       ORDER BY vintage_date DESC, fetched_at DESC) AS rn
          FROM series_observations)
    WHERE rn = 1),
nv AS (SELECT series_id, date, CAST(count(DISTINCT vintage_date) - 1 AS INTEGER) AS revisions
       FROM series_observations GROUP BY 1, 2)
SELECT c.series_id, c.date, c.value, c.vintage_date, c.fetched_at, nv.revisions
FROM cur c JOIN nv USING (series_id, date)
