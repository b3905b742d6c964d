-- uses: clean_registry
SELECT chanle_id,
    replace(translate(company_type, '()', '（）'), '台港澳', '港澳台') AS type_text,
    CASE
        WHEN regexp_matches(type_text, '个体|其它经济成份联营|民办非企业单')
            THEN '内资非法人企业_非公司私营企业_内资非公司企业分支机构'
        WHEN regexp_matches(type_text, '农民专业合作经济组')
            THEN '其他类型'
        WHEN regexp_matches(type_text, '有限责任公司（(自然人|法人独资)|一人有限责任公司|其他有限责任公')
            THEN '内资公司_有限责任公司'
        WHEN regexp_matches(type_text, '其他股份有限公司（非上市）|上市股份有限公')
            THEN '内资公司_股份有限公司'
        WHEN regexp_matches(type_text, '股份有限公司分公司（非上市、国有控股')
            THEN '内资分公司_股份有限公司'
        WHEN regexp_matches(type_text, '联营（法人）|集体所有制（股份合作）|全民（内联）|机关法')
            THEN '内资企业法人'
        WHEN regexp_matches(type_text, '外商投资企业(分公司|办事)')
            THEN '外商投资企业_其他'
        WHEN regexp_matches(type_text, '合资经营（港资')
            THEN '港澳台投资企业_其他'
        ELSE type_text
    END AS type_group
FROM clean_registry
