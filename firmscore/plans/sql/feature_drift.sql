-- uses: feature_cells, parse_labels
-- Without input rows this gives no rows, where the query still lists every feature.
WITH bins AS (
    SELECT feature, if(feature = 'exist_days', floor(value / 365), value) AS bin,
        count(*) FILTER (company_name IN (SELECT company_name FROM parse_labels)) AS labelled,
        count(*) AS companies
    FROM feature_cells
    WHERE join_key = 'chanle_id'
    GROUP BY feature, bin
),
shares AS (
    SELECT *,
        (labelled + 0.5) / (sum(labelled) OVER w + 0.5 * count(*) OVER w) AS p,
        (companies - labelled + 0.5)
            / (sum(companies - labelled) OVER w + 0.5 * count(*) OVER w) AS q
    FROM bins
    WINDOW w AS (PARTITION BY feature)
)
SELECT feature, count(*) AS n_bins,
    CASE WHEN sum(labelled) NOT IN (0, sum(companies)) THEN sum((p - q) * ln(p / q)) END
        AS stability_index
FROM shares
GROUP BY feature
