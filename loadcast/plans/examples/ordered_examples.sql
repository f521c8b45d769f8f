-- The examples in order of their lines, with their split and their batch if it is complete.
-- uses: features_notebook
SELECT *,
       [cpu_m7, cpu_m8, cpu_m13, cpu_m14, mem_m3, nm_m39, nm_m44, nm_m57, nm_m64, job_id] AS features,
       if(ordinal < total // 2, 'train', 'test') AS split,
       if(ordinal // 10 < total // 10, ordinal // 10, NULL) AS batch_id
FROM (
    SELECT *, row_number() OVER (ORDER BY line_id) - 1 AS ordinal, count(*) OVER () AS total
    FROM features_notebook
)
