-- Every run of a job, with the mean use of the job's runs that ended before it began.
-- uses: app_utilization
SELECT run.app_id, run.job_id, run.first_time, count(earlier.app_id) AS n_earlier,
       avg(earlier.mean_cpu_pct) AS predicted_cpu_pct, avg(earlier.mean_mem_mb) AS predicted_mem_mb,
       run.mean_cpu_pct, run.mean_mem_mb
FROM app_utilization AS run
LEFT JOIN app_utilization AS earlier
    ON earlier.job_id = run.job_id AND earlier.last_time < run.first_time
WHERE run.job_id IS NOT NULL
GROUP BY ALL
