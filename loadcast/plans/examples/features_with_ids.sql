-- The examples in the older exports.
-- uses: csv_cells
SELECT line_id,
       numbers[1] AS time, numbers[2] AS cpu_m7, numbers[3] AS cpu_m8, numbers[4] AS cpu_m13,
       numbers[5] AS cpu_m14, numbers[6] AS mem_m3, numbers[7] AS nm_m39, numbers[8] AS nm_m44,
       numbers[10] AS nm_m57, numbers[11] AS mem_avg_mb, numbers[12] AS nm_m64,
       try_cast(container AS DECIMAL(38, 0)) AS container_number,
       try_cast(application AS DECIMAL(38, 0)) AS app_number,
       numbers[15] AS job_id, numbers[9] AS label
FROM (
    SELECT *,
           replace(replace(cells[13], 'ContainerResource_container_e', ''), '_', '') AS container,
           replace(replace(cells[14], 'application_', ''), '_', '') AS application
    FROM csv_cells
    WHERE kind = 'legacy' AND len(cells) = 15
)
WHERE list_count(numbers[:12]) = 12 AND numbers[15] IS NOT NULL
  AND regexp_full_match(container, '[0-9]{1,38}') AND regexp_full_match(application, '[0-9]{1,38}')
