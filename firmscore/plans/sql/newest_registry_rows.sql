-- uses: keyed_rows
SELECT
    row_number() OVER (ORDER BY collected_at DESC NULLS LAST, chanle_id, company_name, attributes)
        AS recency_rank,
    chanle_id, company_name, collected_at,
    attributes[1] AS company_regis_capital,
    attributes[2] AS company_operat_state,
    attributes[3] AS company_type,
    attributes[4] AS company_currency,
    attributes[5] AS company_registration_time,
    attributes[6] AS company_area_code,
    attributes[7] AS company_industry
FROM keyed_rows
WHERE source_table = 'company_registry'
QUALIFY recency_rank <= 1000000
