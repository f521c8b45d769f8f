-- The training table of the points in the responses.
-- uses: response_fields
WITH samples AS (
    SELECT time, replace(hostname, 'Hostname=', '') AS host,
           coalesce(COLUMNS('^(nm_m\d+|cpu_avg_pct|mem_avg_mb)$'), -1) AS '\0',
           source AS container_id,
           'application_'
               || nullif(regexp_extract(source, 'container_(?:e[0-9]+_)?([0-9]+_[0-9]+)_', 1), '')
               AS app_id
    FROM response_fields
    WHERE measurement = 'nodemanager' AND contains(source, 'container')
), cpu_points AS (
    SELECT time, host, coalesce(COLUMNS('^cpu_m\d+'), -1) AS '\0', user_name
    FROM response_fields
    WHERE measurement = 'cpu' AND contains(cpu, 'cpu-total')
), mem_points AS (
    SELECT time, host, coalesce(mem_m3, -1) AS mem_m3 FROM response_fields WHERE measurement = 'mem'
)
SELECT *
FROM cpu_points
JOIN mem_points USING (time, host)
JOIN samples USING (time, host)
JOIN (SELECT app_id, job_id, am_memory, am_vcores, execution_duration FROM jobs_history) USING (app_id)
WHERE time > 1501758105 AND time < 1502196168
