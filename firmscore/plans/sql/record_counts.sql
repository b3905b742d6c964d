-- uses: satellite_records, satellite_winners
WITH facts AS (
    SELECT source_table, company_name, count(DISTINCT attributes) AS n_facts
    FROM satellite_records
    GROUP BY ALL
)
SELECT source_table, company_name, chanle_id, collected_at, n_records, n_facts
FROM satellite_winners JOIN facts USING (source_table, company_name)
WHERE kind = 'record'
