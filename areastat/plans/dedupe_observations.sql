-- Distinct saved rows (null equal to null) with the number of times each was saved.
SELECT series_id, date, value, vintage_date, fetched_at, source_file, count(*) AS copies
FROM series_observations
GROUP BY series_id, date, value, vintage_date, fetched_at, source_file
