-- uses: clean_registry, time_readings
SELECT chanle_id, collected_at, repaired AS registered_at,
    floor((epoch(collected_at) - epoch(repaired)) / 86400)::BIGINT AS exist_days
FROM clean_registry LEFT JOIN time_readings ON company_registration_time = text
