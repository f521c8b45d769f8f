-- The training table with the day on which each row became complete.
-- uses: all_wide_rows
SELECT * EXCLUDE (completed_us), make_timestamp(completed_us)::DATE AS added_day
FROM all_wide_rows
WHERE time > 1501758105 AND time < 1502196168
