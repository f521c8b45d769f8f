-- The training table once every sample has arrived.
-- uses: wide_table
SELECT * FROM wide_table
