-- uses: company_features
SELECT chanle_id, business_level, company_annual_report, company_cancellate_no, company_credit_level
FROM company_features
