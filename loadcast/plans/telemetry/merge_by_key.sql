-- The samples of each host and second, concatenated.
-- uses: project_containers
SELECT time, host,
       list(container_id ORDER BY container_id) AS container_ids,
       flatten(list(six ORDER BY container_id, six)) AS metrics
FROM (
    SELECT *, [nm_m39, nm_m44, cpu_avg_pct, nm_m57, mem_avg_mb, nm_m64] AS six
    FROM project_containers
)
GROUP BY ALL
