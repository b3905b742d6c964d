-- uses: features_by_either_key
-- One row per join key, company and feature.
SELECT join_key, chanle_id, company_name, feature, value::BIGINT AS value
FROM features_by_either_key
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (COLUMNS(* EXCLUDE (join_key, chanle_id, company_name)))
)
