-- uses: keyed_rows, clean_registry
SELECT chanle_id, source_table, max(collected_at) AS last_collected_at,
    (DATE '2018-06-01' - max(collected_at)::DATE)::INT AS days_stale
FROM keyed_rows
WHERE chanle_id IN (SELECT chanle_id FROM clean_registry)
GROUP BY chanle_id, source_table
HAVING last_collected_at IS NULL OR last_collected_at < TIMESTAMP '2017-12-01'
