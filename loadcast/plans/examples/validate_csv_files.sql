-- What becomes of the lines of each feature export.
-- uses: feature_line_outcomes
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (outcome = 'edge') AS n_edge,
       count(*) FILTER (outcome = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (outcome = 'not_numeric') AS n_not_numeric,
       count(*) FILTER (outcome = 'unlabelled') AS n_unlabelled,
       count(*) FILTER (outcome = 'usable') AS n_usable
FROM feature_line_outcomes
GROUP BY ALL
