-- The loss and rank of every saved regressor.
-- uses: regressor_outputs
SELECT *, row_number() OVER (PARTITION BY target ORDER BY loss, model_name)::INT AS model_rank
FROM (
    SELECT model_name, target, count(*) AS n_rows,
           avg((prediction - actual) ** 2) / 2 AS loss, var_pop(actual) / 2 AS baseline_loss
    FROM regressor_outputs
    WHERE time > 1501758105 AND time < 1502196168 AND actual <> -1
    GROUP BY ALL
)
