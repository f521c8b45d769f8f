-- Every container with its application.
-- uses: all_samples
SELECT DISTINCT container_id, app_id FROM all_samples
