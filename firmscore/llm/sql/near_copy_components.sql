-- Each document's number of shingles, and the smallest id that a chain of similar documents reaches.
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT pairs.*
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) pairs
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
