-- The first-layer outputs over each unit's L2 norm in the batch.
-- uses: scored_batches
SELECT line_id, batch_id, list(value / sqrt(greatest(squares, 1e-12)) ORDER BY unit) AS normalized
FROM (
    SELECT *, sum(value * value) OVER (PARTITION BY batch_id, unit) AS squares
    FROM (
        SELECT line_id, batch_id, unnest(first) AS value, generate_subscripts(first, 1) AS unit
        FROM scored_batches
    )
)
GROUP BY ALL
