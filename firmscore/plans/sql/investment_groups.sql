-- uses: investment_links
-- An id spreads only through larger ids, which the least id of a group always can.
WITH RECURSIVE edges AS (
    SELECT investor_id AS chanle_id, investee_id AS other FROM investment_links
    UNION
    SELECT investee_id, investor_id FROM investment_links
),
reach(chanle_id, origin) AS (
    SELECT chanle_id, chanle_id FROM edges
    UNION
    SELECT other, origin FROM reach JOIN edges USING (chanle_id) WHERE origin < other
)
SELECT chanle_id, min(origin) AS group_id,
    count(*) OVER (PARTITION BY min(origin)) AS group_size,
    chanle_id NOT IN (SELECT investee_id FROM investment_links) AS is_top_holder
FROM reach
GROUP BY chanle_id
