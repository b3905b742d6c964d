-- uses: satellite_records, clean_registry, placeholders
SELECT s.chanle_id AS investor_id, c.chanle_id AS investee_id,
    min(s.collected_at) AS first_seen, max(s.collected_at) AS last_seen
FROM satellite_records s JOIN clean_registry c ON s.attributes[1] = c.company_name
WHERE source_table = 'outbound_investments' AND s.chanle_id <> c.chanle_id
    AND c.company_name NOT IN (FROM placeholders)
GROUP BY ALL
