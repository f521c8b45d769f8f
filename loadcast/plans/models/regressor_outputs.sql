-- The output of every saved regressor for the training rows of all times.
-- uses: all_wide_rows, model_layers
SELECT row_id, time, host, container_id, app_id, cpu_avg_pct, mem_avg_mb, model_name, target,
       if(target = 'cpu_avg_pct', cpu_avg_pct, mem_avg_mb) AS actual,
       greatest(0, biases[3] + list_dot_product(second, units[3][1])) AS prediction
FROM (
    SELECT *, [greatest(0, biases[2] + list_dot_product(first, unit)) FOR unit IN units[2]] AS second
    FROM (
        SELECT *, [greatest(0, biases[1] + list_dot_product(x, unit)) FOR unit IN units[1]] AS first
        FROM (
            SELECT *, list_transform(
                [cpu_m7, cpu_m8, cpu_m13, cpu_m14, mem_m3, nm_m39, nm_m44, nm_m57, nm_m64, job_id],
                lambda value, i: value / divisors[i]
            ) AS x
            FROM (
                SELECT *, unnest(['cpu_avg_pct', 'mem_avg_mb']) AS target
                FROM (SELECT *, row_number() OVER () AS row_id FROM all_wide_rows)
            )
            JOIN model_layers USING (target)
        )
    )
)
