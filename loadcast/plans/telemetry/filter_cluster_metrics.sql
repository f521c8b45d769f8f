-- The cluster-wide scheduler points inside the default range.
SELECT time, hostname, service, source, rm_m32, rm_m42
FROM resourcemanager
WHERE time > 1501758105 AND time < 1502196168
  AND contains(service, 'yarn') AND contains(source, 'ClusterMetrics')
