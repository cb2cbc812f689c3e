-- Typed regional GDP rows; markers such as (D) kept as flags.
WITH r AS (
    SELECT trim(Code) AS code, trim(GeoFips) AS geo_fips, trim(TimePeriod) AS period, trim(GeoName) AS geo_name,
           trim(CL_UNIT) AS cl_unit, trim(UNIT_MULT) AS unit_mult, trim(DataValue) AS data_value
    FROM gdp_regional),
b AS (
    SELECT *, row_number() OVER (PARTITION BY code, geo_fips, period
                                 ORDER BY data_value DESC, unit_mult DESC, geo_name DESC, cl_unit DESC) AS rn
    FROM r)
SELECT geo_fips,
       CASE WHEN regexp_full_match(code, 'CAGDP2-[0-9]+') THEN CAST(substr(code, 8) AS INTEGER) END AS line,
       TRY_CAST(period AS INTEGER) AS year, CASE WHEN regexp_full_match(replace(trim(data_value), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(trim(data_value), ',', '') AS DOUBLE) END AS value,
       CASE WHEN regexp_full_match(data_value, '[(].*[)]') THEN substr(data_value, 2, length(data_value) - 2) END AS flag,
       TRY_CAST(unit_mult AS INTEGER) AS unit_mult,
       regexp_replace(geo_name, '[*]$', '') AS geo_name, cl_unit
FROM b WHERE rn = 1
