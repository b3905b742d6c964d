-- uses: training_set
-- Without input rows this gives no rows, where the query still lists every feature.
WITH cells AS MATERIALIZED (
    UNPIVOT (
        SELECT row_number() OVER () AS label_no, * EXCLUDE (chanle_id, company_name)
        FROM training_set
    ) ON COLUMNS(* EXCLUDE (label_no)) INTO NAME name VALUE value
)
SELECT a.name AS column_a, b.name AS column_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value)
    END AS correlation
FROM cells a JOIN cells b ON a.label_no = b.label_no AND a.name < b.name
GROUP BY a.name, b.name
