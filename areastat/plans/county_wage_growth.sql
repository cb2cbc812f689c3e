-- County average annual pay with its growth, and the district pay per job (summed wages over summed jobs).
WITH e AS (
    SELECT trim(area_fips) AS fips, year, max(avg_annual_pay) AS avg_annual_pay,
           max(total_annual_wages) AS total_annual_wages, max(annual_avg_emplvl) AS annual_avg_emplvl,
           max(coalesce(trim(disclosure_code) = 'N', false)) AS suppressed
    FROM employment_counts
    WHERE own_code = 0 AND trim(industry_code) = '10' AND upper(trim(qtr)) = 'A'
    GROUP BY 1, 2),
counties AS (
    SELECT DISTINCT trim(fips) AS fips, trim(name) AS name, state FROM county_codes),
districts AS (
    SELECT state, trim(name) AS name, min(district) AS district FROM district_members GROUP BY 1, 2),
dims AS (
    SELECT c.fips, c.name, c.state, d.district FROM counties c LEFT JOIN districts d USING (state, name)),
r AS (
    SELECT d.state, d.district, d.fips, d.name, e.year, e.avg_annual_pay, e.total_annual_wages,
           e.annual_avg_emplvl, e.suppressed,
           CASE WHEN NOT e.suppressed THEN CAST(e.total_annual_wages AS DOUBLE) / nullif(CAST(e.annual_avg_emplvl AS DOUBLE), 0) END AS wages_per_job
    FROM e JOIN dims d USING (fips)),
dist AS (
    SELECT state, district, year,
           CAST(CASE WHEN count(CASE WHEN TRUE THEN 1 END) > 0 AND count(CASE WHEN TRUE THEN CASE WHEN NOT suppressed THEN total_annual_wages END END) = count(CASE WHEN TRUE THEN 1 END) THEN sum(CASE WHEN TRUE THEN CASE WHEN NOT suppressed THEN total_annual_wages END END) END AS DOUBLE)
             / nullif(CAST(CASE WHEN count(CASE WHEN TRUE THEN 1 END) > 0 AND count(CASE WHEN TRUE THEN CASE WHEN NOT suppressed THEN annual_avg_emplvl END END) = count(CASE WHEN TRUE THEN 1 END) THEN sum(CASE WHEN TRUE THEN CASE WHEN NOT suppressed THEN annual_avg_emplvl END END) END AS DOUBLE), 0) AS add_pay_per_job
    FROM r WHERE district IS NOT NULL GROUP BY ALL)
SELECT r.state, r.fips, r.name, r.district, make_date(r.year, 1, 1) AS date, r.avg_annual_pay,
       r.total_annual_wages, r.annual_avg_emplvl, r.suppressed, r.wages_per_job,
       CASE WHEN NOT r.suppressed AND NOT rp.suppressed THEN (round_even(((CAST(r.avg_annual_pay AS DOUBLE) - CAST(rp.avg_annual_pay AS DOUBLE)) / nullif(CAST(rp.avg_annual_pay AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) END AS pay_growth,
       dc.add_pay_per_job, (round_even(((CAST(dc.add_pay_per_job AS DOUBLE) - CAST(dp.add_pay_per_job AS DOUBLE)) / nullif(CAST(dp.add_pay_per_job AS DOUBLE), 0)) * 10000.0, 0) / 10000.0 * 100.0 + 0.0) AS add_pay_growth
FROM r
LEFT JOIN r rp ON rp.fips = r.fips AND rp.year = r.year - 1
LEFT JOIN dist dc ON dc.state = r.state AND dc.district = r.district AND dc.year = r.year
LEFT JOIN dist dp ON dp.state = r.state AND dp.district = r.district AND dp.year = r.year - 1
WHERE true
