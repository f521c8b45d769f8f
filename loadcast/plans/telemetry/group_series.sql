-- One series per hostname, source and day.
-- uses: filter_time_range
SELECT hostname, source, time // 86400 * 86400 AS day_start,
       list(time ORDER BY place) AS times,
       list(cpu_avg_pct ORDER BY place) AS cpu_values,
       list(mem_avg_mb ORDER BY place) AS mem_values
FROM (
    SELECT *,
           row_number() OVER (ORDER BY time, cpu_avg_pct NULLS FIRST, mem_avg_mb NULLS FIRST) AS place
    FROM filter_time_range
)
GROUP BY ALL
