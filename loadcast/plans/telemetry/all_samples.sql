-- The cleaned container samples of all times, with their arrival.
SELECT time,
       replace(hostname, 'Hostname=', '') AS host,
       coalesce(COLUMNS('^(nm_m\d+|cpu_avg_pct|mem_avg_mb)$'), -1) AS '\0',
       source AS container_id,
       'application_'
           || nullif(regexp_extract(source, 'container_(?:e[0-9]+_)?([0-9]+_[0-9]+)_', 1), '')
           AS app_id,
       received_at
FROM nodemanager
WHERE contains(source, 'container')
