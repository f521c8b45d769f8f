-- The CPU and memory series at the head of each response, side by side.
-- uses: response_fields
SELECT response_id, time, host, coalesce(COLUMNS('^cpu_m\d+'), -1) AS '\0', user_name,
       coalesce(available, -1) AS mem_m3
FROM (SELECT * FROM response_fields WHERE measurement = 'cpu' AND series_no < 2)
JOIN (
    SELECT response_id, time, host, mem_m3 AS available
    FROM response_fields
    WHERE measurement = 'mem' AND series_no < 2
) USING (response_id, time, host)
