-- The training rows in order, split in half.
-- uses: wide_table
SELECT ordinal, time, host, container_id, cpu_avg_pct, mem_avg_mb,
       if(ordinal < count(*) OVER () // 2, 'train', 'test') AS split
FROM (
    SELECT *,
           row_number() OVER (ORDER BY time, host, container_id, cpu_avg_pct, mem_avg_mb) - 1 AS ordinal
    FROM wide_table
)
