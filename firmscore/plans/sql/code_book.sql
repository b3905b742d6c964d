-- uses: keyed_rows, company_tables
WITH rules(attribute, priority, pattern, code) AS (VALUES
    ('company_operat_state', 1, '\[正常|在营|存续|开业|在业', 5),
    ('company_operat_state', 2, '吊销，未注', 2),
    ('company_operat_state', 3, '吊', 1),
    ('company_operat_state', 4, '注', 3),
    ('company_operat_state', 5, '迁', 4),
    ('company_operat_state', 6, '正', 5),
    ('business_level', 1, '[A0]', 4),
    ('business_level', 2, '[B1]', 3),
    ('business_level', 3, '[C2]', 2),
    ('business_level', 4, '[D3]', 1),
    ('company_annual_report', 1, '不需要', 5),
    ('company_annual_report', 2, '已报送', 4),
    ('company_annual_report', 3, '超期报送', 3),
    ('company_annual_report', 4, '未报送', 2),
    ('company_cancellate_no', 1, '正常', 2),
    ('company_cancellate_no', 2, '注销', 1),
    ('company_credit_level', 1, '高级认证企业', 4),
    ('company_credit_level', 2, '一般认证企业', 3),
    ('company_credit_level', 3, '一般信用企业', 2),
    ('company_credit_level', 4, '失信企业', 1),
    ('execute_type', 1, '^(自然人|0)$', 1),
    ('execute_type', 2, '^(企业|1)$', 2),
    ('execute_perform', 1, '全部未履行', 2),
    ('execute_perform', 2, '部分未履行', 1)
),
cells AS (
    SELECT unnest(attribute_names) AS attribute, unnest(attributes) AS raw_text
    FROM keyed_rows JOIN company_tables USING (source_table)
),
spellings AS (
    SELECT attribute, raw_text, count(*) AS n_rows
    FROM cells
    WHERE raw_text IS NOT NULL
    GROUP BY ALL
)
SELECT attribute, raw_text,
    coalesce(arg_min(code, priority) FILTER (regexp_matches(raw_text, pattern)), 0) AS code,
    n_rows
FROM spellings JOIN rules USING (attribute)
GROUP BY attribute, raw_text, n_rows
