-- uses: unfilled_registry
SELECT * REPLACE (
    coalesce(collected_at, (
        SELECT collected_at FROM unfilled_registry WHERE collected_at IS NOT NULL
        GROUP BY collected_at ORDER BY count(*) DESC, collected_at LIMIT 1
    )) AS collected_at
)
FROM unfilled_registry
