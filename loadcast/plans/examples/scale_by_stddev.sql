-- The examples over the deviations of the train split.
-- uses: ordered_examples
SELECT line_id, split,
       COLUMNS('^(\w+_m\d+|job_id)$') / coalesce(
           nullif(stddev_pop(if(split = 'train', COLUMNS('^(\w+_m\d+|job_id)$'), NULL)) OVER (), 0), 1
       ) AS '\0',
       cpu_avg_pct AS label
FROM ordered_examples
