WITH edges AS (
    SELECT resource_name, unnest([published_at, least(next_at, published_at + INTERVAL 120 SECOND)]) AS changed_at,
           unnest([1, -1]) AS step
    FROM archive_readings
    WHERE usage_percent >= 90
)
SELECT resource_name, changed_at,
       (sum(sum(step)) OVER (PARTITION BY resource_name ORDER BY changed_at))::BIGINT AS critical_servers
FROM edges
GROUP BY resource_name, changed_at
HAVING sum(step) <> 0
