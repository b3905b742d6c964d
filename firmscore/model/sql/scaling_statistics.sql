-- uses: parse_labels, clean_registry, company_age
SELECT avg(exist_days) AS exist_days_mean,
    min(exist_days)::DOUBLE AS exist_days_min,
    max(exist_days)::DOUBLE AS exist_days_max
FROM parse_labels JOIN clean_registry USING (company_name) JOIN company_age USING (chanle_id)
