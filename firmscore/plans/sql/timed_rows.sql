-- uses: raw_rows, time_readings
SELECT raw_rows.*, parsed AS collected_at,
    company_name IS NOT DISTINCT FROM 'company_name' AS is_header,
    chanle_id IS NOT NULL AND company_name IS NOT NULL AND NOT is_header AS is_keyed
FROM raw_rows LEFT JOIN time_readings ON time_text = text
