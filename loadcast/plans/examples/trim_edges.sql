-- The lines of the feature exports without each file's first and last.
-- uses: csv_cells
SELECT line_id, file_name, line FROM csv_cells WHERE kind = 'feature' AND NOT is_edge
