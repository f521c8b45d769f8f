-- The job history by application.
SELECT app_id, job_id, am_memory, am_vcores, execution_duration FROM jobs_history
