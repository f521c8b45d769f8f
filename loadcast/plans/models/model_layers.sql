-- The saved models, with the incoming weights of every unit in every layer.
SELECT model_name, target, divisors,
       [layer.bias FOR layer IN layers] AS biases,
       [
           [[row[j] FOR row IN layer.weights] FOR j IN generate_series(1, len(layer.weights[1]))]
           FOR layer IN layers
       ] AS units
FROM saved_models
