-- The lines of both kinds of export, with each cell as text and as a number.
SELECT *,
       [
           if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL)
           FOR cell IN cells
       ] AS numbers
FROM (
    SELECT *,
           line_id IN (min(line_id) OVER file, max(line_id) OVER file) AS is_edge,
           [
               nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
           ] AS cells
    FROM (
        SELECT 'feature' AS kind, * FROM feature_csv UNION ALL SELECT 'legacy', * FROM legacy_csv
    )
    WINDOW file AS (PARTITION BY kind, file_name)
)
