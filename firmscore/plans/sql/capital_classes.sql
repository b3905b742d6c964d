-- uses: clean_registry, capital_readings
SELECT chanle_id, capital, if(capital IS NULL, 0, size_class) AS company_regis_capital_class
FROM clean_registry LEFT JOIN capital_readings ON company_regis_capital = text
