-- The wanted points of each measurement, counted by day.
-- uses: filter_cpu_total, scan_metrics, filter_containers, filter_cluster_metrics, filter_driver_jvm
SELECT measurement, time // 86400 * 86400 AS day_start,
       count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time
FROM (
    SELECT 'host_cpu' AS measurement, time FROM filter_cpu_total
    UNION ALL SELECT 'host_mem', time FROM scan_metrics
    UNION ALL SELECT 'nodemanager', time FROM filter_containers
    UNION ALL SELECT 'resourcemanager', time FROM filter_cluster_metrics
    UNION ALL SELECT 'spark_driver', time FROM filter_driver_jvm
)
GROUP BY ALL
