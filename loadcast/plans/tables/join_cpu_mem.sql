-- Host states: CPU and memory points of the same second.
-- uses: project_host_cpu, project_host_mem
SELECT * FROM project_host_cpu JOIN project_host_mem USING (time, host)
