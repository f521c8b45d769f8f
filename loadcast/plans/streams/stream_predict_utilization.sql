-- The predictions once every sample has arrived.
-- uses: live_predictions
SELECT * EXCLUDE (cpu_avg_pct, mem_avg_mb) FROM live_predictions
