-- Every host CPU point with the code of its account.
SELECT time, host, cpu, user_name, coalesce(user_code, -1) AS user_code
FROM host_cpu LEFT JOIN user_codes USING (user_name)
