WITH entries AS (
    SELECT row_no, sheet, category_name AS lookup_key, main_category AS class_name
    FROM standard_codes
    WHERE sheet = 'industry'
    UNION ALL
    SELECT row_no, sheet, translate(company_type_name, '()', '（）'), company_main_type_name
    FROM standard_codes
    WHERE sheet = 'company_type'
    UNION ALL
    SELECT row_no, sheet, if(length(district_symbol) = 6, district_symbol[1:4], '错误'),
        district_name
    FROM standard_codes
    WHERE sheet = 'district' AND coalesce(district_symbol, district_name) IS NOT NULL
),
kept AS (
    SELECT * FROM entries
    WHERE row_no IN (SELECT min(row_no) FROM entries GROUP BY sheet, lookup_key)
),
codes AS (
    SELECT *, row_number() OVER (PARTITION BY sheet ORDER BY class_name)::INT AS class_code
    FROM (
        SELECT sheet, class_name FROM kept
        UNION
        SELECT sheet, class_name FROM entries WHERE sheet = 'district'
    )
    WHERE class_name IS NOT NULL
)
SELECT row_no, sheet, lookup_key, class_name, class_code
FROM kept LEFT JOIN codes USING (sheet, class_name)
