-- uses: clean_registry, prepare_lookups
-- Each company's search text per sheet, with the sheet's row for it.
WITH searches AS (
    SELECT chanle_id,
        unnest(['industry', 'district', 'company_type']) AS sheet,
        unnest([
            company_industry,
            company_area_code[1:4],
            replace(translate(company_type, '()', '（）'), '台港澳', '港澳台')
        ]) AS search_text
    FROM clean_registry
)
SELECT s.*, row_no, class_code
FROM searches s LEFT JOIN prepare_lookups l ON s.sheet = l.sheet AND search_text = lookup_key
