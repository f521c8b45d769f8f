-- The features under both presets of fixed constants.
-- uses: ordered_examples
SELECT line_id, 'metrics' AS preset,
       [3 * (x - 50) / sqrt(0.8 + 0.005) + 5 FOR x IN features] AS features
FROM ordered_examples
UNION ALL
SELECT line_id, 'notebook', [2 * (x - 0.5) / sqrt(0.5 + 0.1) + 0.5 FOR x IN features]
FROM ordered_examples
