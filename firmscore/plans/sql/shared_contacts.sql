-- uses: company_profile
SELECT attribute, contact, count(*) AS n_companies, min(chanle_id) AS example_id
FROM company_profile
UNPIVOT (contact FOR attribute IN (company_email, company_telephone, company_web_site_url))
GROUP BY ALL
HAVING n_companies > 1
