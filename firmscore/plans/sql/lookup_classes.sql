-- uses: lookup_searches
SELECT chanle_id,
    max(class_code) FILTER (sheet = 'industry') AS category_class,
    max(class_code) FILTER (sheet = 'district') AS district_class,
    max(class_code) FILTER (sheet = 'company_type') AS type_class
FROM lookup_searches
GROUP BY chanle_id
