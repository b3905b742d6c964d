-- uses: name_holders
-- One row per company, with unreadable collection times still null.
WITH kept AS (
    SELECT *,
        [CASE WHEN a NOT IN ('', '暂无', '-', '***', '未公开', 'EEEEE') THEN a END
            FOR a IN attributes] AS cleaned
    FROM name_holders
    QUALIFY row_number() OVER (
        PARTITION BY chanle_id ORDER BY collected_at DESC NULLS LAST, company_name
    ) = 1
)
SELECT chanle_id, company_name, collected_at,
    cleaned[1] AS company_regis_capital,
    cleaned[2] AS company_operat_state,
    cleaned[3] AS company_type,
    cleaned[4] AS company_currency,
    cleaned[5] AS company_registration_time,
    cleaned[6] AS company_area_code,
    cleaned[7] AS company_industry
FROM kept
