-- The readings of each host and of its containers, by hour.
-- uses: project_containers, project_host_cpu, project_host_mem
SELECT host, time // 3600 * 3600 AS hour_start,
       avg(nullif(cpu_m14, -1)) AS mean_user_pct, min(nullif(mem_m3, -1)) AS min_available_pct,
       count(container_id) AS n_samples, count(DISTINCT container_id) AS n_containers,
       avg(nullif(cpu_avg_pct, -1)) AS mean_container_cpu_pct,
       avg(nullif(mem_avg_mb, -1)) AS mean_container_mem_mb
FROM (
    FROM project_containers
    UNION ALL BY NAME FROM project_host_cpu
    UNION ALL BY NAME FROM project_host_mem
)
WHERE host IS NOT NULL
GROUP BY ALL
