-- uses: company_features
SELECT chanle_id, is_email, is_telephone, is_web_site FROM company_features
