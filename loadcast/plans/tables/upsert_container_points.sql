-- The current copy of every container point.
SELECT time, hostname, source, nm_m39, nm_m44, cpu_avg_pct, nm_m57, mem_avg_mb, nm_m64
FROM nodemanager
WHERE contains(source, 'container')
QUALIFY row_number() OVER (
    PARTITION BY time, hostname, source
    ORDER BY received_at DESC, nm_m39 DESC NULLS LAST, nm_m44 DESC NULLS LAST,
             cpu_avg_pct DESC NULLS LAST, nm_m57 DESC NULLS LAST, mem_avg_mb DESC NULLS LAST,
             nm_m64 DESC NULLS LAST
) = 1
