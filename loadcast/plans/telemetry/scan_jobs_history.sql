-- Every execution of a job.
SELECT execution_id, app_id, job_id, am_memory, am_vcores, execution_duration
FROM jobs_history
