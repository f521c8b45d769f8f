-- The punctual samples, summed up by host and five-minute window.
-- uses: all_samples
SELECT host, time // 300 * 300 AS window_start, count(*) AS n_samples,
       avg(nullif(cpu_avg_pct, -1)) AS mean_cpu_pct, max(nullif(cpu_avg_pct, -1)) AS max_cpu_pct,
       avg(nullif(mem_avg_mb, -1)) AS mean_mem_mb, max(nullif(mem_avg_mb, -1)) AS max_mem_mb
FROM all_samples
WHERE abs(epoch_us(received_at) - time * 1000000) <= 3600000000
GROUP BY ALL
