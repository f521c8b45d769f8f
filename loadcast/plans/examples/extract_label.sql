-- The whole CPU label of each training row that has one.
-- uses: features_from_metrics
SELECT time, host, container_id, label FROM features_from_metrics
