-- Saved rows failing a rule, with the first rule they fail.
WITH j AS (
    SELECT o.*, c.frequency AS freq,
           CASE WHEN trim(o.value) IS NULL OR trim(o.value) = '' OR trim(o.value) = '.' THEN 'missing'
                WHEN regexp_full_match(trim(o.value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN 'number' ELSE 'bad' END AS status
    FROM series_observations o LEFT JOIN series_catalog c USING (series_id)),
r AS (
    SELECT series_id, date, value, vintage_date, fetched_at, source_file,
           CASE WHEN value IS NULL THEN 'null_value'
                WHEN status = 'bad' OR trim(value) = '' THEN 'bad_number'
                WHEN freq IS NULL THEN 'unknown_series'
                WHEN NOT (CASE freq WHEN 'A' THEN month(date) = 1 AND day(date) = 1
                                    WHEN 'M' THEN day(date) = 1
                                    WHEN 'W' THEN isodow(date) = 6
                                    ELSE FALSE END) THEN 'bad_date'
                WHEN vintage_date < date THEN 'early_vintage' END AS reason
    FROM j)
SELECT * FROM r WHERE reason IS NOT NULL
