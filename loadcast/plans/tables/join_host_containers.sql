-- Container samples with their host's state.
-- uses: join_cpu_mem, project_containers
SELECT * FROM join_cpu_mem JOIN project_containers USING (time, host)
