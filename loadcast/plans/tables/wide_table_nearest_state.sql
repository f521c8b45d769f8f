-- The training table with each sample's nearest host state within two seconds.
-- uses: project_containers, all_host_cpu, project_jobs
SELECT c.time, c.host, s.* EXCLUDE (time, host), c.* EXCLUDE (time, host), j.* EXCLUDE (app_id),
       CAST(c.time - s.time AS INTEGER) AS clock_offset
FROM project_containers c
JOIN (
    SELECT all_host_cpu.*, coalesce(mem_m3, -1) AS mem_m3
    FROM all_host_cpu JOIN host_mem USING (time, host)
) s ON s.host = c.host AND s.time BETWEEN c.time - 2 AND c.time + 2
JOIN project_jobs j ON j.app_id = c.app_id
QUALIFY rank() OVER (PARTITION BY c.time, c.host ORDER BY abs(c.time - s.time), s.time) = 1
