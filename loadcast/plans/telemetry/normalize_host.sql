-- Every hostname with its bare host.
SELECT hostname, replace(hostname, 'Hostname=', '') AS host, count(*) AS n_points
FROM nodemanager
GROUP BY ALL
