-- The host memory points inside the default range.
SELECT time, host, mem_m3, mem_total_mb
FROM host_mem
WHERE time > 1501758105 AND time < 1502196168
