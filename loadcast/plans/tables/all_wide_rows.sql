-- The training rows of all times, with the arrival of the last of their four parts.
-- uses: all_samples
SELECT time, host, coalesce(COLUMNS('^cpu_m(7|8|13|14)$'), -1) AS '\0', user_name,
       coalesce(mem_m3, -1) AS mem_m3,
       nm_m39, nm_m44, cpu_avg_pct, nm_m57, mem_avg_mb, nm_m64, container_id, app_id,
       job_id, am_memory, am_vcores, execution_duration,
       epoch_us(greatest(s.received_at, c.received_at, m.received_at, j.received_at)) AS completed_us
FROM all_samples s
JOIN host_cpu c USING (time, host)
JOIN host_mem m USING (time, host)
JOIN jobs_history j USING (app_id)
WHERE contains(cpu, 'cpu-total')
