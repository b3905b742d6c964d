-- uses: keyed_rows
WITH both_ways AS (
    SELECT source_table, collected_at,
        unnest(['chanle_id', 'company_name']) AS key_kind,
        unnest([chanle_id, company_name]) AS key_text,
        unnest([company_name, chanle_id]) AS partner
    FROM keyed_rows
)
SELECT key_kind, key_text,
    count(DISTINCT partner) AS n_partners,
    count(DISTINCT source_table)::INT AS n_tables,
    first(partner ORDER BY collected_at DESC NULLS LAST, partner) AS newest_partner
FROM both_ways
GROUP BY ALL
HAVING n_partners > 1
