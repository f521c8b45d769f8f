-- The missing values of every model input, by day.
-- uses: filter_cpu_total, scan_metrics, filter_containers
SELECT metric, time // 86400 * 86400 AS day_start, count(*) AS n_rows,
       count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (value = -1) AS n_minus_one,
       min(nullif(value, -1)) AS min_value, max(nullif(value, -1)) AS max_value
FROM (
    SELECT time, metric, value
    FROM filter_cpu_total
    UNPIVOT INCLUDE NULLS (value FOR metric IN (cpu_m7, cpu_m8, cpu_m13, cpu_m14))
    UNION ALL
    SELECT time, 'mem_m3', mem_m3 FROM scan_metrics
    UNION ALL
    SELECT time, metric, value
    FROM filter_containers
    UNPIVOT INCLUDE NULLS
        (value FOR metric IN (nm_m39, nm_m44, cpu_avg_pct, nm_m57, mem_avg_mb, nm_m64))
)
GROUP BY ALL
