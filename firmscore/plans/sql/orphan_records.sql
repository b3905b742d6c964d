-- uses: keyed_rows, clean_registry, placeholders
SELECT source_table, k.chanle_id, count(*) AS n_rows,
    count(DISTINCT c.chanle_id) AS n_candidates,
    CASE WHEN n_candidates = 1 THEN max(c.chanle_id) END AS suggested_id
FROM keyed_rows k
LEFT JOIN (FROM clean_registry WHERE company_name NOT IN (FROM placeholders)) c USING (company_name)
WHERE source_table <> 'company_registry'
    AND k.chanle_id NOT IN (SELECT chanle_id FROM clean_registry)
GROUP BY source_table, k.chanle_id
