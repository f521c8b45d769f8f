-- The training table with every sample kept.
-- uses: project_containers, project_host_cpu, project_host_mem, project_jobs
SELECT time, host, cpu_m7, cpu_m8, cpu_m13, cpu_m14, user_name, mem_m3,
       nm_m39, nm_m44, cpu_avg_pct, nm_m57, mem_avg_mb, nm_m64, container_id, app_id,
       job_id, am_memory, am_vcores, execution_duration,
       c.host IS NOT NULL AS has_cpu, m.host IS NOT NULL AS has_mem, j.app_id IS NOT NULL AS has_job
FROM project_containers
LEFT JOIN project_host_cpu c USING (time, host)
LEFT JOIN project_host_mem m USING (time, host)
LEFT JOIN project_jobs j USING (app_id)
