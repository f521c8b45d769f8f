-- The container points inside the default range.
-- uses: filter_time_range
SELECT * FROM filter_time_range WHERE contains(source, 'container')
