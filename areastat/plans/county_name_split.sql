-- Survey area names split at the first comma, with ' County' removed from the first part.
SELECT DISTINCT geoid, name,
       replace(split_part(name, ',', 1), ' County', '') AS county_part,
       string_split(name, ',')[2] AS state_part
FROM survey_estimates
