-- Each state's GDP beside the sum of its counties' GDP.
WITH g AS (
    SELECT DISTINCT trim(GeoFips) AS geo_fips, TRY_CAST(trim(TimePeriod) AS INTEGER) AS year, CASE WHEN regexp_full_match(replace(trim(DataValue), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(trim(DataValue), ',', '') AS DOUBLE) END AS value
    FROM gdp_regional WHERE trim(Code) = 'CAGDP2-1'),
k AS (SELECT *, regexp_full_match(geo_fips, '[0-9]{2}000') AS is_state FROM g
      WHERE regexp_full_match(geo_fips, '[0-9]{5}')),
s AS (
    SELECT substr(geo_fips, 1, 2) AS state_code, year,
           max(CASE WHEN is_state THEN value END) AS state_gdp,
           count(CASE WHEN NOT is_state THEN 1 END) AS counties,
           count(CASE WHEN NOT is_state AND value IS NULL THEN 1 END) AS marked,
           sum(CASE WHEN NOT is_state THEN value END) AS county_sum
    FROM k GROUP BY 1, 2)
SELECT *, (round_even((county_sum / nullif(state_gdp, 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS share_pct FROM s
