-- The training table as it reads back from CSV, where empty text is null.
-- uses: wide_table
SELECT * EXCLUDE (host) REPLACE (nullif(user_name, '') AS user_name) FROM wide_table
