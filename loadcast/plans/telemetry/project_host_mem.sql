-- The cleaned host memory points inside the default range.
-- uses: scan_metrics
SELECT time, host, coalesce(mem_m3, -1) AS mem_m3 FROM scan_metrics
