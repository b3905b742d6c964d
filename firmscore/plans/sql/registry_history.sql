-- uses: coded_sightings
WITH marked AS (
    SELECT *,
        company_name IS DISTINCT FROM lag(company_name) OVER w
            OR company_operat_state IS DISTINCT FROM lag(company_operat_state) OVER w
            OR company_regis_capital_class IS DISTINCT FROM lag(company_regis_capital_class) OVER w
            AS is_start
    FROM coded_sightings
    WINDOW w AS (PARTITION BY chanle_id ORDER BY collected_at)
),
numbered AS (
    SELECT *,
        (sum(is_start::INT) OVER (PARTITION BY chanle_id ORDER BY collected_at))::INT AS version_no
    FROM marked
)
SELECT chanle_id, version_no, company_name, company_operat_state, company_regis_capital_class,
    min(collected_at) AS valid_from,
    lead(min(collected_at)) OVER (PARTITION BY chanle_id ORDER BY version_no) AS valid_to,
    count(*) AS n_sightings
FROM numbered
GROUP BY chanle_id, version_no, company_name, company_operat_state, company_regis_capital_class
