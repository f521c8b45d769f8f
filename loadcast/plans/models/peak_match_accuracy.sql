-- The predicted and the actual peak of each batch.
-- uses: scored_batches
SELECT batch_id,
       first(line_id ORDER BY prediction DESC, line_id) AS predicted_line_id,
       first(line_id ORDER BY label DESC, line_id) AS actual_line_id,
       (predicted_line_id = actual_line_id)::INT AS accuracy
FROM scored_batches
GROUP BY batch_id
