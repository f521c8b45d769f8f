-- Every non-null field of every point.
-- uses: response_points
SELECT response_id, series_no, row_no, (place - 1)::INT AS column_no, measurement, time,
       names[place] AS field,
       numbers[place] AS number_value,
       if(numbers[place] IS NULL, cells[place], NULL) AS text_value
FROM (SELECT *, generate_subscripts(cells, 1) AS place FROM response_points)
WHERE cells[place] IS NOT NULL AND place <> list_position(names, 'time')
