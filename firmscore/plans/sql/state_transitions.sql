-- uses: coded_sightings
WITH steps AS (
    SELECT chanle_id, date_trunc('month', collected_at)::DATE AS seen_month,
        lag(company_operat_state) OVER (PARTITION BY chanle_id ORDER BY collected_at) AS from_state,
        company_operat_state AS to_state
    FROM coded_sightings
    WHERE company_operat_state <> 0
)
SELECT seen_month, from_state, to_state,
    count(*) AS n_transitions, count(DISTINCT chanle_id) AS n_ids
FROM steps
WHERE from_state <> to_state
GROUP BY ALL
