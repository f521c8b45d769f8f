-- The punctual container samples with their host's punctual state.
-- uses: all_samples
SELECT time, host, coalesce(COLUMNS('^cpu_m(7|8|13|14)$'), -1) AS '\0', user_name,
       coalesce(mem_m3, -1) AS mem_m3,
       nm_m39, nm_m44, cpu_avg_pct, nm_m57, mem_avg_mb, nm_m64, container_id, app_id
FROM all_samples s JOIN host_cpu c USING (time, host) JOIN host_mem m USING (time, host)
WHERE time > 1501758105 AND time < 1502196168 AND contains(cpu, 'cpu-total')
  AND abs(epoch_us(s.received_at) - time * 1000000) <= 3600000000
  AND abs(epoch_us(c.received_at) - time * 1000000) <= 3600000000
  AND abs(epoch_us(m.received_at) - time * 1000000) <= 3600000000
