-- uses: satellite_winners
WITH contacts AS (
    SELECT * FROM satellite_winners WHERE source_table = 'company_contacts' AND is_first_of_id
)
SELECT chanle_id, company_name,
    coalesce(collected_at, (
        SELECT collected_at FROM contacts WHERE collected_at IS NOT NULL
        GROUP BY collected_at ORDER BY count(*) DESC, collected_at LIMIT 1
    )) AS collected_at,
    cleaned[1] AS company_email,
    cleaned[2] AS company_telephone,
    cleaned[3] AS company_web_site_url
FROM contacts
