-- County names used in more than one state.
SELECT trim(name) AS name, count(DISTINCT state) AS states, list_sort(list_distinct(list(state))) AS state_list
FROM county_codes GROUP BY 1 HAVING count(DISTINCT state) > 1
