WITH days AS (SELECT unnest([DATE '2022-12-31', DATE '2024-12-31']) AS day, unnest(['before', 'after']) AS release),
o AS (SELECT d.release, c.measure, c.geo_fips AS fips, o.date, TRY_CAST(trim(o.value) AS DOUBLE) AS v
      FROM days d JOIN series_observations o ON o.vintage_date <= d.day JOIN series_catalog c USING (series_id)
      WHERE c.frequency = 'A' AND c.measure IN ('MHINC', 'UNEMP', 'LABF', 'POVP', 'POP')
        AND o.date >= DATE '2017-01-01' AND month(o.date) = 1 AND day(o.date) = 1
      QUALIFY row_number() OVER (PARTITION BY d.release, o.series_id, o.date ORDER BY o.vintage_date DESC, o.fetched_at DESC) = 1),
w AS (SELECT release, fips, date, max(v) FILTER (measure = 'MHINC') AS inc, max(v) FILTER (measure = 'UNEMP') AS un,
             max(v) FILTER (measure = 'LABF') AS lf, max(v) FILTER (measure = 'POVP') AS pov,
             round_even(max(v) FILTER (measure = 'POP') * 1000, 0) AS pop FROM o GROUP BY ALL),
i AS (SELECT release, fips, date, unnest(['household_income', 'co_unemployment_rate', 'co_percent_in_pov', 'county_population']) AS indicator,
             unnest([inc, round_even(un / nullif(lf, 0), 4) * 100, round_even(pov / nullif(pop, 0), 4) * 100, pop]) AS v FROM w),
b AS (SELECT fips, date, indicator, max(v) FILTER (release = 'before') AS before, max(v) FILTER (release = 'after') AS after
      FROM i GROUP BY ALL)
SELECT DISTINCT c.state, b.fips, b.date, b.indicator, b.before, b.after, b.after - b.before AS difference,
       CASE WHEN before IS NULL THEN 'new' WHEN after IS NULL THEN 'withdrawn' ELSE 'revised' END AS change
FROM b JOIN county_codes c ON trim(c.fips) = b.fips WHERE b.before IS DISTINCT FROM b.after
