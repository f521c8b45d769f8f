-- The points in the responses, counted by measurement and day.
-- uses: response_points
SELECT measurement, time // 86400 * 86400 AS day_start,
       count(*) AS n_points, count(DISTINCT response_id) AS n_responses,
       min(time) AS first_time, max(time) AS last_time
FROM response_points
WHERE measurement IN ('cpu', 'mem', 'nodemanager', 'resourcemanager')
GROUP BY ALL
