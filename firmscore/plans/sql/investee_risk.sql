-- uses: investment_links, company_features
SELECT investor_id, count(*) AS n_investees,
    count(*) FILTER (company_operat_state IN (1, 2, 3)) AS n_closed,
    count(*) FILTER (execute_persons_num > 0) AS n_defaulters,
    count(*) FILTER (execute_perform = 2) AS n_wholly_unmet,
    avg((company_operat_state IN (1, 2, 3) OR execute_persons_num > 0)::INT) AS risky_share
FROM investment_links JOIN company_features ON investee_id = chanle_id
GROUP BY investor_id
