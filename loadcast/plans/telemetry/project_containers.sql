-- The cleaned container samples inside the default range.
-- uses: all_samples
SELECT * EXCLUDE (received_at) FROM all_samples WHERE time > 1501758105 AND time < 1502196168
