-- uses: keyed_rows, clean_registry
-- The distinct satellite rows of the companies' ids.
SELECT DISTINCT source_table, chanle_id, company_name, collected_at, attributes
FROM keyed_rows
WHERE source_table <> 'company_registry' AND chanle_id IN (SELECT chanle_id FROM clean_registry)
