-- The examples in complete batches, with the first layer and the output of the live CPU model.
-- uses: ordered_examples, model_layers
SELECT line_id, batch_id, cpu_avg_pct AS label, first,
       greatest(0, biases[3] + list_dot_product(second, units[3][1])) AS prediction
FROM (
    SELECT *, [greatest(0, biases[2] + list_dot_product(first, unit)) FOR unit IN units[2]] AS second
    FROM (
        SELECT *, [greatest(0, biases[1] + list_dot_product(x, unit)) FOR unit IN units[1]] AS first
        FROM (
            SELECT *, list_transform(features, lambda value, i: value / divisors[i]) AS x
            FROM (SELECT *, 'cpu_live' AS model_name FROM ordered_examples WHERE batch_id IS NOT NULL)
            JOIN model_layers USING (model_name)
        )
    )
)
