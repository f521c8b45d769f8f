-- The peak use of each job's containers per size of grant, and a grant a tenth above that peak.
-- uses: filter_containers
SELECT job_id, vcore_limit, mem_limit_mb,
       count(DISTINCT source) AS n_containers,
       max(nullif(cpu_avg_pct, -1)) AS peak_cpu_pct,
       max(nullif(mem_avg_mb, -1)) AS peak_mem_mb,
       CAST(if(peak_cpu_pct <= 0, 1, ceil(peak_cpu_pct * 110 / 10000)) AS BIGINT)
           AS recommended_vcores,
       CAST(if(peak_mem_mb <= 0, 1, ceil(peak_mem_mb * 110 / 51200)) AS BIGINT) * 512
           AS recommended_mem_mb
FROM filter_containers
JOIN jobs_history ON app_id = 'application_'
    || nullif(regexp_extract(source, 'container_(?:e[0-9]+_)?([0-9]+_[0-9]+)_', 1), '')
GROUP BY job_id, vcore_limit, mem_limit_mb
