-- uses: company_features
WITH earlier AS {company_features WHERE load_date IS NULL OR load_date < DATE '2018-05-25'},
actions AS (
    SELECT *, if(chanle_id IN (SELECT chanle_id FROM earlier), 'update', 'insert') AS action
    FROM (FROM company_features EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'delete' FROM earlier WHERE chanle_id NOT IN (SELECT chanle_id FROM company_features)
)
SELECT chanle_id, action, * EXCLUDE (chanle_id, action) FROM actions
