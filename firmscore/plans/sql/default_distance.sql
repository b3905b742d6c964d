-- uses: investment_links, court_default_codes
WITH RECURSIVE reached(chanle_id, hops, nearest_defaulter_id) USING KEY (chanle_id) AS (
    SELECT chanle_id, 0, chanle_id FROM court_default_codes WHERE execute_persons_num > 0
    UNION ALL
    SELECT investor_id, min(hops) + 1, min(nearest_defaulter_id)
    FROM reached JOIN investment_links ON chanle_id = investee_id
    WHERE investor_id NOT IN (SELECT chanle_id FROM recurring.reached)
    GROUP BY investor_id
)
SELECT * FROM reached
