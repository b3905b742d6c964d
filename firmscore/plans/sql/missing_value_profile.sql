-- uses: timed_rows, company_tables, placeholders
WITH profiled AS (
    SELECT source_table, ['chanle_id', 'company_name', time_column] || attribute_names AS names
    FROM company_tables
),
cells AS (
    SELECT source_table, unnest(names) AS column_name,
        unnest([chanle_id, company_name, time_text] || attributes) AS cell
    FROM timed_rows JOIN profiled USING (source_table)
    WHERE NOT is_header
),
judged AS (
    SELECT *,
        CASE
            WHEN cell IS NULL THEN 'null'
            WHEN cell IN (FROM placeholders) THEN 'placeholder'
            ELSE 'present'
        END AS state
    FROM cells
)
SELECT source_table, column_name,
    count(*) FILTER (state = 'null') AS n_null,
    count(*) FILTER (state = 'placeholder') AS n_placeholder,
    count(*) FILTER (state = 'present') AS n_present,
    count(DISTINCT cell) FILTER (state = 'present') AS n_distinct,
    (max(length(cell)) FILTER (state = 'present'))::INT AS max_length
FROM (SELECT source_table, unnest(names) AS column_name FROM profiled)
LEFT JOIN judged USING (source_table, column_name)
GROUP BY ALL
