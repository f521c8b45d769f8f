-- The application of every execution as a number.
-- uses: app_id_round_trip
SELECT execution_id, app_id, app_number FROM jobs_history LEFT JOIN app_id_round_trip USING (app_id)
