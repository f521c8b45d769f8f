-- The complete batches of both splits.
-- uses: ordered_examples
SELECT line_id, split, place // 10 AS batch_id, (place % 10)::INT AS slot
FROM (
    SELECT line_id, split, row_number() OVER (PARTITION BY split ORDER BY line_id) - 1 AS place
    FROM ordered_examples
)
QUALIFY count(*) OVER (PARTITION BY split, place // 10) = 10
