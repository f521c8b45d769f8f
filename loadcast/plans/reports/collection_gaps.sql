-- The silences of more than five minutes in each host's CPU and memory reports.
-- uses: project_host_cpu, project_host_mem
SELECT *, coalesce(next_time, 1502196167) - last_time AS silent_seconds
FROM (
    SELECT feed, host, time AS last_time,
           lead(time) OVER (PARTITION BY feed, host ORDER BY time) AS next_time
    FROM (
        SELECT 'host_cpu' AS feed, host, time FROM project_host_cpu
        UNION ALL
        SELECT 'host_mem', host, time FROM project_host_mem
    )
)
WHERE host IS NOT NULL AND silent_seconds > 300
