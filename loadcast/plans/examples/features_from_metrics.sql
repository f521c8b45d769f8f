-- The twelve features and both whole labels of each labelled training row.
-- uses: wide_table
SELECT time, host, container_id, cpu_m7, cpu_m8, cpu_m13, cpu_m14,
       coalesce(user_code, -1) AS user_code, mem_m3, nm_m39, nm_m44, nm_m57, nm_m64, job_id,
       trunc(cpu_avg_pct)::BIGINT AS label, trunc(mem_avg_mb)::BIGINT AS mem_label
FROM wide_table LEFT JOIN user_codes USING (user_name)
WHERE cpu_avg_pct <> -1
