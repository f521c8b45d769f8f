-- The node-manager points in the responses.
-- uses: response_fields
SELECT response_id, time, hostname, source, nm_m39, nm_m44, cpu_avg_pct, nm_m57, mem_avg_mb, nm_m64
FROM response_fields
WHERE measurement = 'nodemanager'
