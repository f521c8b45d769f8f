-- The cleaned cluster-wide scheduler points.
-- uses: filter_cluster_metrics
SELECT time, replace(hostname, 'Hostname=', '') AS host, coalesce(COLUMNS('^rm_m\d+'), -1) AS '\0'
FROM filter_cluster_metrics
