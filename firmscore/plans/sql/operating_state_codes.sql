-- uses: clean_registry, code_book
SELECT chanle_id, c.company_operat_state AS state_text,
    coalesce((SELECT code FROM code_book WHERE attribute = 'company_operat_state'
        AND raw_text = c.company_operat_state), 0) AS company_operat_state
FROM clean_registry c
