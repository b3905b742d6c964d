-- uses: parse_labels, clean_registry, name_holders
SELECT company_name,
    CASE
        WHEN c.chanle_id IS NOT NULL THEN 'matched'
        WHEN h.chanle_id IS NOT NULL THEN 'superseded'
        ELSE 'unknown'
    END AS status,
    c.chanle_id, count(*) AS n_labels, count(DISTINCT score) AS n_scores,
    min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score
FROM parse_labels
LEFT JOIN clean_registry c USING (company_name)
LEFT JOIN name_holders h USING (company_name)
GROUP BY ALL
