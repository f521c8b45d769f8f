-- The cleaned all-cores CPU points of all times.
SELECT time, host, coalesce(COLUMNS('^cpu_m(7|8|13|14)$'), -1) AS '\0', user_name
FROM host_cpu
WHERE contains(cpu, 'cpu-total')
