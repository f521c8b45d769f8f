-- The cleaned all-cores CPU points inside the default range.
-- uses: all_host_cpu
SELECT * FROM all_host_cpu WHERE time > 1501758105 AND time < 1502196168
