-- uses: feature_cells
-- Without input rows this gives no rows, where the query still lists every feature.
SELECT feature,
    count(*) - count(value) AS n_null,
    count(*) FILTER (value = 0) AS n_zero,
    count(DISTINCT value) AS n_distinct,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    stddev_pop(value) AS stddev_value,
    median(value::DOUBLE) AS median_value
FROM feature_cells
WHERE join_key = 'chanle_id'
GROUP BY feature
