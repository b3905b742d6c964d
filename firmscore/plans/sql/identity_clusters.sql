-- uses: placeholders
WITH RECURSIVE pairs AS (
    SELECT DISTINCT chanle_id, company_name
    FROM company_registry
    WHERE company_name <> 'company_name'
        AND chanle_id NOT IN (FROM placeholders) AND company_name NOT IN (FROM placeholders)
),
reach(chanle_id, origin) AS (
    SELECT chanle_id, chanle_id FROM pairs
    UNION
    SELECT other.chanle_id, origin
    FROM reach JOIN pairs own USING (chanle_id) JOIN pairs other USING (company_name)
),
members AS (SELECT chanle_id, min(origin) AS cluster_id FROM reach GROUP BY chanle_id),
sizes AS (
    SELECT cluster_id, count(DISTINCT chanle_id) AS n_ids, count(DISTINCT company_name) AS n_names
    FROM members JOIN pairs USING (chanle_id)
    GROUP BY cluster_id
)
SELECT chanle_id, cluster_id, n_ids, n_names FROM members JOIN sizes USING (cluster_id)
