-- High school share of every county with its margin of error, and whether the change over five years exceeds the margins.
WITH cells AS (
    SELECT trim(geoid) AS fips, CAST(trim(year) AS INTEGER) AS year, trim(variable) AS variable,
           max(estimate) AS e, max(CASE WHEN moe >= 0 THEN moe END) AS m
    FROM survey_estimates WHERE trim(geoid) IN (SELECT trim(fips) FROM county_codes) GROUP BY ALL),
named AS (
    SELECT *, variable LIKE 'S1501_C01_%' AND right(variable, 3) IN ('003', '004', '005', '009', '010', '011', '012', '013') AS part,
           variable IN ('S1501_C01_001', 'S1501_C01_006') AS whole
    FROM cells),
sums AS (
    SELECT fips, year,
           CASE WHEN count(CASE WHEN part THEN e END) = 8 THEN sum(CASE WHEN part THEN e END) END AS n,
           CASE WHEN count(CASE WHEN part THEN m END) = 8 THEN sqrt(sum(CASE WHEN part THEN m * m END)) END AS n_moe,
           CASE WHEN count(CASE WHEN whole THEN e END) = 2 THEN sum(CASE WHEN whole THEN e END) END AS d,
           CASE WHEN count(CASE WHEN whole THEN m END) = 2 THEN sqrt(sum(CASE WHEN whole THEN m * m END)) END AS d_moe
    FROM named GROUP BY ALL),
shares AS (
    SELECT fips, year, 100 * n / nullif(d, 0) AS hsg_share,
           100 * sqrt(CASE WHEN n_moe ^ 2 >= (n / nullif(d, 0)) ^ 2 * d_moe ^ 2 THEN n_moe ^ 2 - (n / nullif(d, 0)) ^ 2 * d_moe ^ 2
                           ELSE n_moe ^ 2 + (n / nullif(d, 0)) ^ 2 * d_moe ^ 2 END) / nullif(d, 0) AS share_moe
    FROM sums)
SELECT s.fips, s.year, s.hsg_share, s.share_moe, s.hsg_share - b.hsg_share AS change,
       sqrt(s.share_moe ^ 2 + b.share_moe ^ 2) AS change_moe, abs(s.hsg_share - b.hsg_share) > sqrt(s.share_moe ^ 2 + b.share_moe ^ 2) AS significant
FROM shares s LEFT JOIN shares b ON b.fips = s.fips AND b.year = s.year - 5
