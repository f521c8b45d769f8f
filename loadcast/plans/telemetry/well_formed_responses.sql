-- The well-formed responses, with their list of series.
SELECT response_id, document, json_extract(document, '$.series[*]') AS series
FROM (SELECT response_id, try_cast(body AS JSON) AS document FROM metric_responses)
WHERE json_type(document) = 'OBJECT'
  AND coalesce(json_type(document, '$.series'), 'NULL') IN ('NULL', 'ARRAY')
  AND NOT list_contains([
      coalesce(
          json_type(s, '$.name') = 'VARCHAR'
          AND json_type(s, '$.columns') = 'ARRAY'
          AND json_type(s, '$.values') = 'ARRAY'
          AND list_has_all(['VARCHAR'], json_type(s, '$.columns[*]'))
          AND list_has_all(['ARRAY'], json_type(s, '$.values[*]')),
          false)
      FOR s IN json_extract(document, '$.series[*]')
  ], false)
