-- Every line of the feature exports, with its numbers and what becomes of it.
-- uses: csv_cells
SELECT line_id, file_name,
       numbers[2] AS cpu_m7, numbers[3] AS cpu_m8, numbers[4] AS cpu_m13, numbers[5] AS cpu_m14,
       numbers[7] AS mem_m3, numbers[8] AS nm_m39, numbers[9] AS nm_m44, numbers[11] AS nm_m57,
       numbers[13] AS nm_m64, numbers[16] AS job_id,
       numbers[10] AS cpu_avg_pct, numbers[12] AS mem_avg_mb,
       CASE
           WHEN is_edge THEN 'edge'
           WHEN len(cells) <> 19 THEN 'wrong_width'
           WHEN list_count(list_select(numbers, [2, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13, 16])) < 12
               THEN 'not_numeric'
           WHEN -1 IN (numbers[10], numbers[12]) THEN 'unlabelled'
           ELSE 'usable'
       END AS outcome
FROM csv_cells
WHERE kind = 'feature'
