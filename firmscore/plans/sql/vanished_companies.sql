-- uses: keyed_rows, clean_registry, name_holders
WITH vanished AS (
    SELECT chanle_id, company_name, collected_at, count(*) OVER (PARTITION BY chanle_id) AS n_rows
    FROM keyed_rows
    WHERE source_table = 'company_registry'
        AND chanle_id NOT IN (SELECT chanle_id FROM clean_registry)
    QUALIFY row_number() OVER (
        PARTITION BY chanle_id ORDER BY collected_at DESC NULLS LAST, company_name
    ) = 1
)
SELECT v.*, h.chanle_id AS lost_to_id,
    v.company_name IN (SELECT company_name FROM clean_registry) AS name_survives
FROM vanished v JOIN name_holders h ON v.company_name = h.company_name
