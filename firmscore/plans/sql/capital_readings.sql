-- Every spelling of registered capital that is a plain number, with its size class.
WITH numbers AS (
    SELECT DISTINCT company_regis_capital AS text,
        coalesce(
            TRY_CAST(trim(text) AS DOUBLE), if(trim(text) LIKE '-%', '-inf', 'inf')::DOUBLE
        ) AS capital
    FROM company_registry
    WHERE regexp_full_match(company_regis_capital, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
)
SELECT text, capital,
    CASE
        WHEN capital = 0 THEN NULL
        WHEN capital <= 10 THEN 1
        WHEN capital <= 50 THEN 2
        WHEN capital <= 100 THEN 3
        WHEN capital <= 500 THEN 4
        WHEN capital <= 1000 THEN 5
        WHEN capital <= 5000 THEN 6
        WHEN capital <= 10000 THEN 7
        WHEN capital <= 50000 THEN 9
        ELSE 10
    END AS size_class
FROM numbers
