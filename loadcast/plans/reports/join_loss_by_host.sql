-- What becomes of the samples of each host.
-- uses: project_containers, all_host_cpu
WITH states AS (SELECT DISTINCT time, host FROM all_host_cpu JOIN host_mem USING (time, host))
SELECT host, outcome, count(*) AS n_samples
FROM (
    SELECT host,
           CASE
               WHEN host IS NULL THEN 'no_host'
               WHEN app_id IS NULL THEN 'bad_id'
               WHEN NOT EXISTS (FROM states s WHERE s.host = c.host AND abs(s.time - c.time) <= 2)
                   THEN 'no_host_state'
               WHEN NOT EXISTS (FROM states s WHERE s.host = c.host AND s.time = c.time)
                   THEN 'clock_offset'
               WHEN NOT EXISTS (FROM jobs_history j WHERE j.app_id = c.app_id) THEN 'no_history'
               ELSE 'joined'
           END AS outcome
    FROM project_containers c
)
GROUP BY ALL
