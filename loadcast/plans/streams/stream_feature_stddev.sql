-- The moments of every container metric.
-- uses: all_samples
SELECT metric, count(*) AS n_rows, avg(value) AS mean, stddev_pop(value) AS stddev
FROM all_samples
UNPIVOT (value FOR metric IN (nm_m39, nm_m44, cpu_avg_pct, nm_m57, mem_avg_mb, nm_m64))
GROUP BY ALL
