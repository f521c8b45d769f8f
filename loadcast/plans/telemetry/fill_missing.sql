-- All node-manager points with -1 for null metrics.
SELECT time, hostname, source,
       coalesce(COLUMNS(* EXCLUDE (time, hostname, source, received_at)), -1) AS '\0'
FROM nodemanager
