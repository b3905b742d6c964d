SELECT fields[1] AS company_name,
    coalesce(TRY_CAST(regexp_extract(fields[3], '\d+') AS DOUBLE), 'inf'::DOUBLE) AS score
FROM (SELECT string_split(name_province_score, '_') AS fields FROM score_labels)
WHERE regexp_matches(fields[3], '\d')
