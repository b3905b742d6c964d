-- uses: raw_rows
-- Every text that is read as a time: as a whole (parsed), or else by a date inside it (repaired).
WITH texts AS (
    SELECT time_text AS text FROM raw_rows
    UNION SELECT company_registration_time FROM company_registry
    UNION SELECT change_time FROM business_changes
),
attempts AS (
    SELECT text, true AS is_strict, regexp_extract_all(text, '[0-9]+') AS fields
    FROM texts
    WHERE regexp_full_match(text, '\d{4}(-\d\d?-|/\d\d?/)\d\d?( \d\d:\d\d(:\d\d)?)?')
    UNION ALL
    SELECT text, true, [text[1:4], text[5:6], text[7:8]]
    FROM texts
    WHERE regexp_full_match(text, '\d{8}')
    UNION ALL
    SELECT text, false, regexp_extract_all(regexp_extract(text, '\d{4}[年-]\d\d?[月-]\d\d?'), '\d+')
    FROM texts
),
numbers AS (
    SELECT text, is_strict,
        TRY_CAST(array_to_string(fields[1:3], '-') AS DATE) AS on_day,
        coalesce(fields[4], '0')::INT AS h,
        coalesce(fields[5], '0')::INT AS m,
        coalesce(fields[6], '0')::INT AS s
    FROM attempts
),
valid AS (
    SELECT text, is_strict, on_day::TIMESTAMP + to_seconds(3600 * h + 60 * m + s) AS moment
    FROM numbers
    WHERE year(on_day) BETWEEN 1678 AND 2261 AND h < 24 AND m < 60 AND s < 60
)
SELECT text, max(moment) FILTER (is_strict) AS parsed, coalesce(parsed, max(moment)) AS repaired
FROM valid
GROUP BY text
