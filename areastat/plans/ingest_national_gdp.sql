-- Typed national accounts rows by table, line and year; values not rescaled.
WITH r AS (
    SELECT trim(TableName) AS table_name, trim(LineNumber) AS line_text, trim(TimePeriod) AS period,
           LineDescription AS description, trim(DataValue) AS data_value, trim(UNIT_MULT) AS unit_mult
    FROM gdp_national WHERE regexp_full_match(trim(TimePeriod), '[0-9]{4}')),
b AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, line_text, period
                                 ORDER BY data_value DESC, description DESC, unit_mult DESC) AS rn
    FROM r)
SELECT table_name, TRY_CAST(line_text AS INTEGER) AS line, CAST(period AS INTEGER) AS year, description,
       CASE WHEN regexp_full_match(replace(trim(data_value), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(trim(data_value), ',', '') AS DOUBLE) END AS value, TRY_CAST(unit_mult AS INTEGER) AS unit_mult
FROM b WHERE rn = 1
