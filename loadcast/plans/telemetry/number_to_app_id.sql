-- The numeric application of every execution as an id again.
-- uses: app_id_round_trip
SELECT execution_id, app_number, restored_id
FROM jobs_history LEFT JOIN app_id_round_trip USING (app_id)
