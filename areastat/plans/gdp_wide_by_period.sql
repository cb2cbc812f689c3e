-- Regional GDP with one column per year 2017 to 2023.
WITH r AS (
    SELECT trim(GeoFips) AS GeoFips, trim(Code) AS Code, trim(TimePeriod) AS period, CASE WHEN regexp_full_match(replace(trim(DataValue), ',', ''), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(replace(trim(DataValue), ',', '') AS DOUBLE) END AS value
    FROM gdp_regional WHERE trim(TimePeriod) IN ('2017', '2018', '2019', '2020', '2021', '2022', '2023'))
SELECT GeoFips, Code,
       max(CASE WHEN period = '2017' THEN value END) AS DataValue_2017,
       max(CASE WHEN period = '2018' THEN value END) AS DataValue_2018,
       max(CASE WHEN period = '2019' THEN value END) AS DataValue_2019,
       max(CASE WHEN period = '2020' THEN value END) AS DataValue_2020,
       max(CASE WHEN period = '2021' THEN value END) AS DataValue_2021,
       max(CASE WHEN period = '2022' THEN value END) AS DataValue_2022,
       max(CASE WHEN period = '2023' THEN value END) AS DataValue_2023
FROM r GROUP BY GeoFips, Code
