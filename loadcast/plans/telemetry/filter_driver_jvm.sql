-- The points on the main JVM of Spark applications inside the default range.
SELECT time, app_id, service, source, COLUMNS('^sp_m')
FROM spark_driver
WHERE time > 1501758105 AND time < 1502196168
  AND contains(source, 'jvm') AND contains(service, 'driver')
