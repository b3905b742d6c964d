-- uses: satellite_records, time_readings
WITH change_days AS (
    SELECT DISTINCT chanle_id, repaired::DATE AS changed_on
    FROM satellite_records JOIN time_readings ON attributes[1] = text
    WHERE source_table = 'business_changes'
),
measured AS (
    SELECT *, changed_on - lag(changed_on) OVER w AS gap,
        count(*) OVER (w RANGE BETWEEN CURRENT ROW AND INTERVAL 364 DAYS FOLLOWING) AS in_next_year
    FROM change_days
    WINDOW w AS (PARTITION BY chanle_id ORDER BY changed_on)
)
SELECT chanle_id, count(*) AS n_change_days,
    min(changed_on) AS first_change, max(changed_on) AS last_change,
    max(gap)::INT AS longest_gap_days, max(in_next_year) AS busiest_year_changes
FROM measured
GROUP BY chanle_id
