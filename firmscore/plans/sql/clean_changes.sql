-- uses: satellite_records, placeholders
WITH changes AS (SELECT * FROM satellite_records WHERE source_table = 'business_changes')
SELECT chanle_id, company_name,
    coalesce(collected_at, (
        SELECT collected_at FROM changes WHERE collected_at IS NOT NULL
        GROUP BY collected_at ORDER BY count(*) DESC, collected_at LIMIT 1
    )) AS collected_at,
    CASE WHEN attributes[1] NOT IN (FROM placeholders) THEN attributes[1] END AS change_time
FROM changes
