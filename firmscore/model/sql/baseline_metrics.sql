-- uses: training_set
WITH errors AS (
    SELECT score,
        unnest(['state', 'capital', 'state_capital']) AS baseline,
        score - unnest(predictions) AS miss
    FROM (
        SELECT score, [
            avg(score) OVER (PARTITION BY company_operat_state),
            avg(score) OVER (PARTITION BY company_regis_capital_class),
            avg(score) OVER (PARTITION BY company_operat_state, company_regis_capital_class)
        ] AS predictions
        FROM training_set
    )
)
SELECT baseline, count(miss) AS n_rows, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, avg(miss * miss) AS mse,
    1 - mse / nullif(var_pop(score), 0) AS r2, median(abs(miss)) AS median_abs_error
FROM (SELECT unnest(['state', 'capital', 'state_capital']) AS baseline)
LEFT JOIN errors USING (baseline)
GROUP BY baseline
