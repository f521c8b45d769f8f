-- The cleaned JVM gauges, with each application as a number.
-- uses: filter_driver_jvm, app_id_round_trip
SELECT time, app_id, app_number, coalesce(COLUMNS('^sp_m\d+'), -1) AS '\0'
FROM filter_driver_jvm LEFT JOIN app_id_round_trip USING (app_id)
