-- The row-wise and the pairwise loss of each batch, summed term by term.
-- uses: scored_batches
SELECT batch_id, sum((prediction - label) ** 2) / 20 AS loss,
       sum(list_sum([(prediction - other) ** 2 FOR other IN labels])) / 20 AS pairwise_loss
FROM (SELECT *, list(label) OVER (PARTITION BY batch_id) AS labels FROM scored_batches)
GROUP BY ALL
