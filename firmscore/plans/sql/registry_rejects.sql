-- uses: timed_rows, clean_registry
WITH judged AS (
    SELECT chanle_id, company_name, collected_at,
        CASE
            WHEN is_header THEN 'header'
            WHEN NOT is_keyed THEN 'null_key'
            WHEN row_number() OVER copies > 1 THEN 'repeat'
            WHEN rank() OVER rivals > 1 THEN 'lost_name'
            WHEN company_name NOT IN (SELECT company_name FROM clean_registry) THEN 'lost_id'
        END AS reason
    FROM timed_rows
    WHERE source_table = 'company_registry'
    WINDOW copies AS (PARTITION BY chanle_id, company_name, collected_at, attributes),
        rivals AS (
            PARTITION BY is_keyed, company_name
            ORDER BY collected_at DESC NULLS LAST, chanle_id, attributes
        )
)
SELECT * FROM judged WHERE reason IS NOT NULL
