-- The status and the contents of every response.
-- uses: well_formed_responses, response_series, response_points
SELECT response_id,
       CASE
           WHEN body IS NULL THEN 'missing'
           WHEN document IS NULL THEN 'malformed'
           WHEN json_type(document, '$.error') <> 'NULL' THEN 'error'
           WHEN coalesce(row_count, 0) = 0 THEN 'empty'
           ELSE 'ok'
       END AS status,
       coalesce(series_count, 0) AS n_series,
       coalesce(row_count, 0)::BIGINT AS n_rows,
       coalesce(point_count, 0) AS n_points
FROM metric_responses
LEFT JOIN well_formed_responses USING (response_id)
LEFT JOIN (
    SELECT response_id, count(*) AS series_count, sum(len(value_rows)) AS row_count
    FROM response_series
    GROUP BY ALL
) USING (response_id)
LEFT JOIN (
    SELECT response_id, count(*) AS point_count FROM response_points GROUP BY ALL
) USING (response_id)
