WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, coalesce(published_at > previous_at + INTERVAL 10 MINUTE, true) AS is_restart FROM archive_readings
),
walk AS (
    SELECT server_name, resource_name, position, usage_percent AS smoothed FROM steps WHERE is_restart
    UNION ALL
    SELECT server_name, resource_name, steps.position, 0.2 * usage_percent + 0.8 * smoothed
    FROM walk JOIN steps USING (server_name, resource_name)
    WHERE steps.position = walk.position + 1 AND NOT is_restart
)
SELECT trace_id, server_name, resource_name, published_at, usage_percent, is_restart, smoothed
FROM steps JOIN walk USING (server_name, resource_name, position)
