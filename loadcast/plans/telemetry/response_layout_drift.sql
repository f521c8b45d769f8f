-- Every list of columns, compared with its measurement's usual one.
-- uses: response_series
WITH layouts AS (
    SELECT measurement, array_to_string(names, ',') AS layout, count(*) AS n_series,
           sum(len(value_rows))::BIGINT AS n_rows, min(response_id) AS first_response_id,
           min(names) AS names
    FROM response_series
    GROUP BY ALL
), usual AS (
    SELECT measurement, layout AS usual_layout, names AS usual_names
    FROM layouts
    QUALIFY row_number() OVER (PARTITION BY measurement ORDER BY n_series DESC, layout) = 1
)
SELECT measurement, layout, n_series, n_rows, first_response_id, layout = usual_layout AS is_usual,
       len([n FOR n IN list_distinct(usual_names)
            IF list_position(names, n) <> list_position(usual_names, n)])::INT AS n_moved,
       len([n FOR n IN list_distinct(usual_names) IF NOT list_contains(names, n)])::INT AS n_missing
FROM layouts JOIN usual USING (measurement)
