-- The latest and peak use of every container.
-- uses: all_samples
SELECT container_id, app_id, count(*) AS n_samples, min(time) AS first_time, max(time) AS last_time,
       last(cpu_avg_pct ORDER BY time, cpu_avg_pct) FILTER (cpu_avg_pct <> -1) AS latest_cpu_pct,
       max(nullif(cpu_avg_pct, -1)) AS peak_cpu_pct,
       last(mem_avg_mb ORDER BY time, mem_avg_mb) FILTER (mem_avg_mb <> -1) AS latest_mem_mb,
       max(nullif(mem_avg_mb, -1)) AS peak_mem_mb
FROM all_samples
GROUP BY ALL
