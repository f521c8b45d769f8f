-- The examples over the deviations of their own split.
-- uses: ordered_examples
SELECT line_id, split,
       COLUMNS('^(\w+_m\d+|job_id)$') / coalesce(
           nullif(stddev_pop(COLUMNS('^(\w+_m\d+|job_id)$')) OVER (PARTITION BY split), 0), 1
       ) AS '\0',
       cpu_avg_pct AS label
FROM ordered_examples
