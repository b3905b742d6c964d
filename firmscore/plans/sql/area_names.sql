-- uses: clean_registry
WITH cities AS (
    SELECT district_symbol[1:4] AS company_area_code, district_name AS area_name
    FROM standard_codes
    WHERE sheet = 'district' AND length(district_symbol) = 6
        AND regexp_matches(district_symbol, '^\d{4}')
    QUALIFY row_no = min(row_no) OVER (PARTITION BY district_symbol[1:4])
)
SELECT chanle_id, company_area_code, area_name
FROM clean_registry LEFT JOIN cities USING (company_area_code)
