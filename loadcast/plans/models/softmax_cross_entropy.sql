-- The cross-entropy and accuracy of the saved load classifier per host.
-- uses: all_samples, model_layers
WITH scaled AS (
    SELECT host, biases, units,
           CASE WHEN cpu_avg_pct < 25 THEN 1 WHEN cpu_avg_pct < 100 THEN 2 ELSE 3 END AS truth,
           list_transform(
               [nm_m39, nm_m44, nm_m57, mem_avg_mb, nm_m64], lambda value, i: value / divisors[i]
           ) AS x
    FROM (SELECT *, 'load_classes' AS model_name FROM all_samples WHERE cpu_avg_pct <> -1)
    JOIN model_layers USING (model_name)
), first AS (
    SELECT * REPLACE ([greatest(0, biases[1] + list_dot_product(x, u)) FOR u IN units[1]] AS x)
    FROM scaled
), second AS (
    SELECT * REPLACE ([greatest(0, biases[2] + list_dot_product(x, u)) FOR u IN units[2]] AS x)
    FROM first
), third AS (
    SELECT * REPLACE ([greatest(0, biases[3] + list_dot_product(x, u)) FOR u IN units[3]] AS x)
    FROM second
), outputs AS (
    SELECT host, truth, [biases[4] + list_dot_product(x, u) FOR u IN units[4]] AS logits FROM third
)
SELECT host, count(*) AS n_rows,
       avg(ln(list_sum([exp(logit - list_max(logits)) FOR logit IN logits]))
           + list_max(logits) - logits[truth]) AS cross_entropy,
       avg((list_position(logits, list_max(logits)) = truth)::INT) AS accuracy
FROM outputs
GROUP BY ALL
