-- The default page of container samples.
-- uses: filter_containers
SELECT time, hostname, source, cpu_avg_pct, mem_avg_mb
FROM filter_containers
ORDER BY ALL NULLS FIRST
LIMIT 10000 OFFSET 500
