-- uses: clean_registry, satellite_winners
-- Each company's profile twice: with satellites joined by id, and joined by name.
WITH matches AS (
    SELECT 'chanle_id' AS join_key, c.*, source_table, cleaned, n_records
    FROM clean_registry c
    LEFT JOIN satellite_winners s ON c.chanle_id = s.chanle_id AND is_first_of_id
    UNION ALL
    SELECT 'company_name', c.*, source_table, cleaned, n_records
    FROM clean_registry c
    LEFT JOIN satellite_winners s
        ON c.company_name = s.company_name AND (is_first_of_id OR kind = 'record')
)
SELECT * EXCLUDE (source_table, cleaned, n_records),
    max(cleaned[1]) FILTER (source_table = 'customs_ratings') AS business_level,
    max(cleaned[1]) FILTER (source_table = 'company_contacts') AS company_email,
    max(cleaned[2]) FILTER (source_table = 'company_contacts') AS company_telephone,
    max(cleaned[3]) FILTER (source_table = 'company_contacts') AS company_web_site_url,
    max(cleaned[1]) FILTER (source_table = 'trade_credit') AS company_annual_report,
    max(cleaned[2]) FILTER (source_table = 'trade_credit') AS company_cancellate_no,
    max(cleaned[3]) FILTER (source_table = 'trade_credit') AS company_credit_level,
    max(cleaned[1]) FILTER (source_table = 'business_changes') AS change_time,
    max(if(source_table = 'business_changes', n_records, 0)) AS business_change_num,
    max(cleaned[1]) FILTER (source_table = 'company_promoters') AS company_initiate_type,
    max(if(source_table = 'company_promoters', n_records, 0)) AS promoters_info_num,
    max(cleaned[1]) FILTER (source_table = 'senior_managers') AS company_employee_name,
    max(if(source_table = 'senior_managers', n_records, 0)) AS senior_manager_num,
    max(cleaned[1]) FILTER (source_table = 'outbound_investments') AS investment_company_name,
    max(if(source_table = 'outbound_investments', n_records, 0)) AS outbound_investment_num,
    max(cleaned[1]) FILTER (source_table = 'court_defaults') AS execute_type,
    max(cleaned[2]) FILTER (source_table = 'court_defaults') AS execute_perform,
    max(if(source_table = 'court_defaults', n_records, 0)) AS execute_persons_num
FROM matches
GROUP BY ALL
