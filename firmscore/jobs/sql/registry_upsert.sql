-- uses: clean_registry
WITH earlier AS {clean_registry WHERE load_date IS NULL OR load_date < DATE '2018-05-01'},
actions AS (
    SELECT *, if(chanle_id IN (SELECT chanle_id FROM earlier), 'update', 'insert') AS action
    FROM (FROM clean_registry EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'delete' FROM earlier WHERE chanle_id NOT IN (SELECT chanle_id FROM clean_registry)
    UNION ALL
    SELECT *, 'unchanged' FROM (FROM clean_registry INTERSECT FROM earlier)
)
SELECT chanle_id, action, * EXCLUDE (chanle_id, action) FROM actions
