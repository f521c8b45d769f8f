-- The outputs of both live models for the training rows of all times.
-- uses: regressor_outputs
SELECT time, host, container_id, app_id, cpu_avg_pct, mem_avg_mb,
       max(prediction) FILTER (model_name = 'cpu_live') AS predicted_cpu_pct,
       max(prediction) FILTER (model_name = 'mem_live') AS predicted_mem_mb
FROM regressor_outputs
WHERE model_name IN ('cpu_live', 'mem_live')
GROUP BY row_id, time, host, container_id, app_id, cpu_avg_pct, mem_avg_mb
