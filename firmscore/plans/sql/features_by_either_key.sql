-- uses: profiles_by_either_key, code_book, company_age, lookup_classes, capital_classes
SELECT join_key, chanle_id, company_name,
    coalesce((SELECT code FROM code_book WHERE attribute = 'company_operat_state'
        AND raw_text = p.company_operat_state), 0) AS company_operat_state,
    coalesce((SELECT code FROM code_book WHERE attribute = 'business_level'
        AND raw_text = p.business_level), 0) AS business_level,
    coalesce((SELECT code FROM code_book WHERE attribute = 'company_annual_report'
        AND raw_text = p.company_annual_report), 0) AS company_annual_report,
    coalesce((SELECT code FROM code_book WHERE attribute = 'company_cancellate_no'
        AND raw_text = p.company_cancellate_no), 0) AS company_cancellate_no,
    coalesce((SELECT code FROM code_book WHERE attribute = 'company_credit_level'
        AND raw_text = p.company_credit_level), 0) AS company_credit_level,
    business_change_num, promoters_info_num, senior_manager_num, outbound_investment_num,
    coalesce((SELECT code FROM code_book WHERE attribute = 'execute_type'
        AND raw_text = p.execute_type), 0) AS execute_type,
    coalesce((SELECT code FROM code_book WHERE attribute = 'execute_perform'
        AND raw_text = p.execute_perform), 0) AS execute_perform,
    execute_persons_num, exist_days,
    category_class, district_class, company_regis_capital_class, type_class,
    (company_email IS NOT NULL)::INT AS is_email,
    (company_telephone IS NOT NULL)::INT AS is_telephone,
    (company_web_site_url IS NOT NULL)::INT AS is_web_site
FROM profiles_by_either_key p
JOIN company_age USING (chanle_id)
JOIN lookup_classes USING (chanle_id)
JOIN capital_classes USING (chanle_id)
