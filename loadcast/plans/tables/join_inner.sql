-- Container samples with the memory available on their host.
-- uses: project_containers, project_host_mem
SELECT * FROM project_containers JOIN project_host_mem USING (time, host)
