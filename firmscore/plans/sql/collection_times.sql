-- uses: timed_rows
SELECT source_table, time_text, collected_at, count(*) AS n_rows
FROM timed_rows
WHERE time_text IS NOT NULL
GROUP BY ALL
