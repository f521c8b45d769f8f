-- The examples in the feature exports.
-- uses: feature_line_outcomes
SELECT * EXCLUDE (file_name, outcome) FROM feature_line_outcomes WHERE outcome = 'usable'
