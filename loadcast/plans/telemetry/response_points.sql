-- Every point in the responses, with each cell as text and as a number.
-- uses: response_series
SELECT *,
       try_cast(cells[list_position(names, 'time')] AS BIGINT) AS time,
       [
           if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL)
           FOR cell IN cells
       ] AS numbers
FROM (
    SELECT response_id, series_no, measurement, names,
           json_extract_string(unnest(value_rows), '$[*]') AS cells,
           (generate_subscripts(value_rows, 1) - 1)::INT AS row_no
    FROM response_series
)
WHERE len(cells) = len(names)
  AND regexp_full_match(cells[list_position(names, 'time')], ' *[+-]?\d+ *')
  AND time IS NOT NULL
