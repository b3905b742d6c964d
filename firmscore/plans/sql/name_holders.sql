-- uses: keyed_rows
-- The newest registry row of each name. Lists compare element by element, with nulls last.
SELECT chanle_id, company_name, collected_at, attributes
FROM keyed_rows
WHERE source_table = 'company_registry'
QUALIFY row_number() OVER (
    PARTITION BY company_name ORDER BY collected_at DESC NULLS LAST, chanle_id, attributes
) = 1
