-- The examples in single precision.
-- uses: ordered_examples
SELECT line_id, features::FLOAT[] AS features, cpu_avg_pct::FLOAT AS label FROM ordered_examples
