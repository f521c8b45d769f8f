-- Every point in the responses, with all known fields by name.
-- uses: response_points
SELECT response_id, series_no, measurement, time,
       cells[list_position(names, 'host')] AS host,
       cells[list_position(names, 'cpu')] AS cpu,
       cells[list_position(names, 'user_name')] AS user_name,
       cells[list_position(names, 'hostname')] AS hostname,
       cells[list_position(names, 'source')] AS source,
       numbers[list_position(names, 'cpu_m7')] AS cpu_m7,
       numbers[list_position(names, 'cpu_m8')] AS cpu_m8,
       numbers[list_position(names, 'cpu_m13')] AS cpu_m13,
       numbers[list_position(names, 'cpu_m14')] AS cpu_m14,
       numbers[list_position(names, 'mem_m3')] AS mem_m3,
       numbers[list_position(names, 'nm_m39')] AS nm_m39,
       numbers[list_position(names, 'nm_m44')] AS nm_m44,
       numbers[list_position(names, 'cpu_avg_pct')] AS cpu_avg_pct,
       numbers[list_position(names, 'nm_m57')] AS nm_m57,
       numbers[list_position(names, 'mem_avg_mb')] AS mem_avg_mb,
       numbers[list_position(names, 'nm_m64')] AS nm_m64
FROM response_points
