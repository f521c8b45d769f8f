-- Container samples with the metrics of a scheduler on the same host.
-- uses: project_containers, project_cluster_metrics
SELECT * FROM project_containers JOIN project_cluster_metrics USING (time, host)
