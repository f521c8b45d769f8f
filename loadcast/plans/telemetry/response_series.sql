-- Every series of a well-formed response.
-- uses: well_formed_responses
SELECT response_id, series_no,
       json_extract_string(one, '$.name') AS measurement,
       json_extract_string(one, '$.columns[*]') AS names,
       json_extract(one, '$.values[*]') AS value_rows
FROM (
    SELECT response_id, unnest(series) AS one, (generate_subscripts(series, 1) - 1)::INT AS series_no
    FROM well_formed_responses
)
