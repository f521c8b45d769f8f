-- The use of every application, with its latest execution.
-- uses: project_containers
SELECT *
FROM (
    SELECT app_id, count(*) AS n_samples,
           count(DISTINCT container_id) AS n_containers, count(DISTINCT host) AS n_hosts,
           min(time) AS first_time, max(time) AS last_time,
           avg(nullif(cpu_avg_pct, -1)) AS mean_cpu_pct, max(nullif(cpu_avg_pct, -1)) AS max_cpu_pct,
           avg(nullif(mem_avg_mb, -1)) AS mean_mem_mb, max(nullif(mem_avg_mb, -1)) AS max_mem_mb
    FROM project_containers
    WHERE app_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT app_id, job_id, am_memory, am_vcores, execution_duration
    FROM jobs_history
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY execution_id DESC) = 1
) USING (app_id)
