SELECT * FROM {company_features WHERE collected_at < TIMESTAMP '2018-04-16'}
