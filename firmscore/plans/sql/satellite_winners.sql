-- uses: satellite_records, company_tables
-- The newest row of each name in each satellite, and whether it is also the newest of its id.
WITH first_of_name AS (
    SELECT *, count(*) OVER (PARTITION BY source_table, company_name) AS n_records
    FROM satellite_records
    QUALIFY row_number() OVER (
        PARTITION BY source_table, company_name
        ORDER BY collected_at DESC NULLS LAST, chanle_id, attributes
    ) = 1
)
SELECT source_table, kind, chanle_id, company_name, collected_at, n_records,
    [CASE WHEN a NOT IN ('', '暂无', '-', '***', '未公开', 'EEEEE') THEN a END
        FOR a IN attributes] AS cleaned,
    row_number() OVER (
        PARTITION BY source_table, chanle_id ORDER BY collected_at DESC NULLS LAST, company_name
    ) = 1 AS is_first_of_id
FROM first_of_name JOIN company_tables USING (source_table)
