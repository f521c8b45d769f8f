-- The errors of both live models per application.
-- uses: regressor_outputs
SELECT app_id, target, count(*) AS n_rows,
       avg(actual) AS mean_actual, avg(prediction) AS mean_predicted,
       avg((prediction - actual) ** 2) / 2 AS loss, max(abs(prediction - actual)) AS max_abs_error
FROM regressor_outputs
WHERE time > 1501758105 AND time < 1502196168
  AND model_name IN ('cpu_live', 'mem_live') AND actual <> -1
GROUP BY ALL
