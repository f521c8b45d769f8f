-- Container samples with their application's JVM gauges, or zeros.
-- uses: project_containers, project_driver_jvm
SELECT project_containers.*, coalesce(COLUMNS('^sp_m\d+'), 0) AS '\0'
FROM project_containers LEFT JOIN project_driver_jvm USING (time, app_id)
