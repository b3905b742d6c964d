-- uses: company_features
SELECT chanle_id, execute_type, execute_perform, execute_persons_num FROM company_features
