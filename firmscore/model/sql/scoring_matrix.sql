-- uses: company_features, scaling_statistics
WITH scaled AS (
    SELECT * REPLACE (
        (
            SELECT (coalesce(exist_days, exist_days_mean) - exist_days_min)
                / nullif(exist_days_max - exist_days_min, 0)
            FROM scaling_statistics
        ) AS exist_days
    )
    FROM company_features
)
SELECT chanle_id, company_name, coalesce(COLUMNS(* EXCLUDE (chanle_id, company_name)), 0)::DOUBLE
FROM scaled
