-- The deviation of each feature in each split.
-- uses: ordered_examples
SELECT split, feature, count(*) AS n_rows, stddev_pop(value) AS stddev
FROM ordered_examples UNPIVOT (
    value FOR feature IN
        (cpu_m7, cpu_m8, cpu_m13, cpu_m14, mem_m3, nm_m39, nm_m44, nm_m57, nm_m64, job_id)
)
GROUP BY ALL
