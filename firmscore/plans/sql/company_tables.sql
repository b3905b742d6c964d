-- The nine company tables, with their kind, time column and attributes.
SELECT * FROM (VALUES
    ('company_registry', 'registry', 'gather_time',
        ['company_regis_capital', 'company_operat_state', 'company_type', 'company_currency',
         'company_registration_time', 'company_area_code', 'company_industry']),
    ('customs_ratings', 'snapshot', 'company_gather_time', ['business_level']),
    ('company_contacts', 'snapshot', 'company_gather_time',
        ['company_email', 'company_telephone', 'company_web_site_url']),
    ('trade_credit', 'snapshot', 'company_gather_time',
        ['company_annual_report', 'company_cancellate_no', 'company_credit_level']),
    ('business_changes', 'record', 'company_gather_time', ['change_time']),
    ('company_promoters', 'record', 'company_gather_time', ['company_initiate_type']),
    ('senior_managers', 'record', 'company_gather_time', ['company_employee_name']),
    ('outbound_investments', 'record', 'company_gather_time', ['investment_company_name']),
    ('court_defaults', 'record', 'company_gather_time', ['execute_type', 'execute_perform'])
) AS tables(source_table, kind, time_column, attribute_names)
