-- The training table with cluster metrics and JVM gauges.
-- uses: wide_table, project_cluster_metrics, project_driver_jvm
SELECT wide_table.*,
       coalesce(COLUMNS('^rm_m\d+'), -1) AS '\0',
       coalesce(COLUMNS('^sp_m\d+'), 0) AS '\0'
FROM wide_table
LEFT JOIN project_cluster_metrics USING (time, host)
LEFT JOIN project_driver_jvm USING (time, app_id)
