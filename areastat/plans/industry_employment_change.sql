-- Private employment by county and industry with its one- and four-year change.
WITH e AS (
    SELECT trim(area_fips) AS fips, trim(industry_code) AS industry_code, year,
           max(annual_avg_emplvl) AS emplvl, max(coalesce(trim(disclosure_code) = 'N', false)) AS suppressed
    FROM employment_counts WHERE own_code = 5 AND upper(trim(qtr)) = 'A' GROUP BY 1, 2, 3),
c AS (SELECT e.* FROM e WHERE e.fips IN (SELECT trim(fips) FROM county_codes))
SELECT a.fips, a.industry_code, a.year, a.emplvl, a.suppressed,
       CASE WHEN NOT a.suppressed AND NOT b.suppressed THEN (round_even(((CAST(a.emplvl AS DOUBLE) - CAST(b.emplvl AS DOUBLE)) / nullif(CAST(b.emplvl AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) END AS change_1yr,
       CASE WHEN NOT a.suppressed AND NOT d.suppressed THEN (round_even(((CAST(a.emplvl AS DOUBLE) - CAST(d.emplvl AS DOUBLE)) / nullif(CAST(d.emplvl AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) END AS change_4yr
FROM c a
LEFT JOIN c b ON b.fips = a.fips AND b.industry_code = a.industry_code AND b.year = a.year - 1
LEFT JOIN c d ON d.fips = a.fips AND d.industry_code = a.industry_code AND d.year = a.year - 4
