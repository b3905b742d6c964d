-- uses: parse_labels, clean_registry
SELECT chanle_id, count(*) AS n_labels,
    if(('0x' || md5('1:' || chanle_id)[1:8])::BIGINT % 100 < 20, 'test', 'train') AS split,
    (('0x' || md5('2:' || chanle_id)[1:8])::BIGINT % 10)::INT AS fold
FROM parse_labels JOIN clean_registry USING (company_name)
GROUP BY chanle_id
