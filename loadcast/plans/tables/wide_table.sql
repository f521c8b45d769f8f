-- The training table of the default range.
-- uses: join_host_containers, project_jobs
SELECT * FROM join_host_containers JOIN project_jobs USING (app_id)
