-- Container samples with their application's history.
-- uses: project_containers, project_jobs
SELECT * FROM project_containers JOIN project_jobs USING (app_id)
