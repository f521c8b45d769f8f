-- The correlation of every feature with every label; the row of nulls keeps pairs without data.
-- uses: wide_table
SELECT feature, target, count(*) FILTER (x <> -1 AND y <> -1) AS n_rows,
       nullif(corr(x, y) FILTER (x <> -1 AND y <> -1), 'NaN'::DOUBLE) AS correlation
FROM (FROM wide_table UNION ALL BY NAME SELECT NULL AS time)
UNPIVOT INCLUDE NULLS (
    x FOR feature IN (cpu_m7, cpu_m8, cpu_m13, cpu_m14, mem_m3, nm_m39, nm_m44, nm_m57, nm_m64, job_id)
)
UNPIVOT INCLUDE NULLS (y FOR target IN (cpu_avg_pct, mem_avg_mb))
GROUP BY ALL
