-- uses: company_features
WITH classed AS (
    SELECT *, coalesce(category_class, 0) AS sector, coalesce(district_class, 0) AS district
    FROM company_features
)
SELECT coalesce(sector, -1) AS category_class, coalesce(district, -1) AS district_class,
    count(*) AS n_companies,
    count(*) FILTER (company_operat_state = 5) AS n_operating,
    count(*) FILTER (execute_persons_num > 0) AS n_defaulters,
    avg(exist_days) AS mean_exist_days
FROM classed
GROUP BY CUBE (sector, district)
HAVING count(*) > 0
