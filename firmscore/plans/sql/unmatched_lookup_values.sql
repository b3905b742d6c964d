-- uses: lookup_searches
SELECT sheet, search_text, if(row_no IS NULL, 'no_row', 'no_class') AS reason,
    count(*) AS n_companies
FROM lookup_searches
WHERE search_text IS NOT NULL AND class_code IS NULL
GROUP BY ALL
