-- Per series: periods, periods revised after first release, mean and largest absolute revision.
WITH r AS (
    SELECT series_id, date, CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(trim(value) AS DOUBLE) END AS value, vintage_date,
           row_number() OVER (PARTITION BY series_id, date ORDER BY vintage_date, fetched_at) AS first_rank,
           row_number() OVER (PARTITION BY series_id, date ORDER BY vintage_date DESC, fetched_at DESC) AS last_rank
    FROM series_observations),
p AS (
    SELECT f.series_id, f.date, f.vintage_date <> l.vintage_date AS revised,
           CASE WHEN f.vintage_date <> l.vintage_date
                THEN abs(CAST(l.value AS DECIMAL(38,10)) - CAST(f.value AS DECIMAL(38,10))) END AS abs_rev
    FROM r f JOIN r l ON l.series_id = f.series_id AND l.date = f.date AND l.last_rank = 1
    WHERE f.first_rank = 1)
SELECT series_id, count(*) AS periods, count(CASE WHEN revised THEN 1 END) AS revised_periods,
       CAST(sum(abs_rev) AS DOUBLE) / nullif(CAST(count(abs_rev) AS DOUBLE), 0) AS mean_abs_revision,
       CAST(max(abs_rev) AS DOUBLE) AS max_abs_revision
FROM p GROUP BY series_id
