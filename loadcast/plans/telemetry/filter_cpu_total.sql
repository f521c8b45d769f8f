-- The all-cores CPU points inside the default range.
SELECT time, host, cpu, user_name, cpu_m7, cpu_m8, cpu_m12, cpu_m13, cpu_m14
FROM host_cpu
WHERE time > 1501758105 AND time < 1502196168 AND contains(cpu, 'cpu-total')
