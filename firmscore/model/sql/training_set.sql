-- uses: parse_labels, scoring_matrix
SELECT chanle_id, company_name, score, m.* EXCLUDE (chanle_id, company_name)
FROM parse_labels JOIN scoring_matrix m USING (company_name)
