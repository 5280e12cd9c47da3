WITH raised AS (
    SELECT *, sum(if(previous_level <> 'normal' AND published_at <= previous_at + INTERVAL 5 MINUTE, 0, 1))
              OVER (PARTITION BY server_name, resource_name ORDER BY position) AS episode
    FROM archive_readings
    WHERE level <> 'normal'
)
SELECT arg_min(trace_id, position) AS first_trace_id, server_name, resource_name,
       min(published_at) AS started_at, max(published_at) AS last_at, count(*) AS readings,
       max(usage_percent) AS peak_usage, arg_max(level, usage_percent) AS peak_level,
       min(published_at) FILTER (level = 'critical') AS first_critical_at,
       max(next_at) FILTER (next_level = 'normal' AND next_at <= published_at + INTERVAL 5 MINUTE) AS recovered_at
FROM raised
GROUP BY server_name, resource_name, episode
