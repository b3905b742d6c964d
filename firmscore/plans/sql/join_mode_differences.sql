-- uses: feature_cells
SELECT chanle_id, company_name, feature,
    max(value) FILTER (join_key = 'chanle_id') AS by_id,
    max(value) FILTER (join_key = 'company_name') AS by_name
FROM feature_cells
GROUP BY ALL
HAVING by_id <> by_name
