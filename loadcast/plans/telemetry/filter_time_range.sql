-- The node-manager points inside the default range.
SELECT time, hostname, source, nm_m39, nm_m44, cpu_avg_pct, nm_m57, mem_avg_mb, nm_m64,
       vcore_limit, mem_limit_mb
FROM nodemanager
WHERE time > 1501758105 AND time < 1502196168
