-- uses: satellite_winners, clean_registry, company_tables
WITH kept AS (
    SELECT s.source_table, s.chanle_id, c.company_name AS matched_name
    FROM satellite_winners s LEFT JOIN clean_registry c ON s.company_name = c.company_name
    WHERE is_first_of_id OR kind = 'record'
),
counts AS (
    SELECT source_table, count(chanle_id) AS satellite_rows,
        [count(DISTINCT chanle_id), count(matched_name)] AS matches,
        (SELECT count(*) FROM clean_registry) AS rows_after
    FROM company_tables LEFT JOIN kept USING (source_table)
    WHERE kind <> 'registry'
    GROUP BY source_table
)
SELECT source_table, join_key, satellite_rows, matched_companies,
    rows_after - matched_companies AS unmatched_companies,
    satellite_rows - matched_companies AS unused_rows,
    rows_after
FROM (
    SELECT *, unnest(['chanle_id', 'company_name']) AS join_key,
        unnest(matches) AS matched_companies
    FROM counts
)
