-- Every CPU point, with the memory points of the same second if there are any.
-- uses: project_host_cpu, project_host_mem
SELECT * FROM project_host_cpu LEFT JOIN project_host_mem USING (time, host)
