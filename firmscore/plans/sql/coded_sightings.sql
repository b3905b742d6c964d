-- uses: keyed_rows, code_book, capital_readings
-- What was seen of each registry id at each readable time.
SELECT chanle_id, collected_at, company_name,
    coalesce((SELECT code FROM code_book WHERE attribute = 'company_operat_state'
        AND raw_text = attributes[2]), 0) AS company_operat_state,
    if(capital IS NULL, 0, size_class) AS company_regis_capital_class
FROM keyed_rows LEFT JOIN capital_readings ON attributes[1] = text
WHERE source_table = 'company_registry' AND collected_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY chanle_id, collected_at ORDER BY company_name, attributes
) = 1
