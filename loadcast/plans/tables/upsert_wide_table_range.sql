-- The training table after the two default builds.
-- uses: all_wide_rows
SELECT * EXCLUDE (completed_us), 1 AS run_no
FROM all_wide_rows
WHERE time > 1501758105 AND time <= 1501977600 AND completed_us < 1502064000000000
UNION ALL
SELECT * EXCLUDE (completed_us), 2 FROM all_wide_rows WHERE time > 1501977600 AND time < 1502196168
