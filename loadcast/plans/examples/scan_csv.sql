-- The inner lines of the feature exports that have 19 cells.
-- uses: csv_cells
SELECT line_id, file_name,
       cells[1] AS time, cells[2] AS cpu_m7, cells[3] AS cpu_m8, cells[4] AS cpu_m13,
       cells[5] AS cpu_m14, cells[6] AS user_name, cells[7] AS mem_m3, cells[8] AS nm_m39,
       cells[9] AS nm_m44, cells[10] AS cpu_avg_pct, cells[11] AS nm_m57, cells[12] AS mem_avg_mb,
       cells[13] AS nm_m64, cells[14] AS container_id, cells[15] AS app_id, cells[16] AS job_id,
       cells[17] AS am_memory, cells[18] AS am_vcores, cells[19] AS execution_duration
FROM csv_cells
WHERE kind = 'feature' AND NOT is_edge AND len(cells) = 19
