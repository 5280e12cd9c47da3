-- Distinct archived readings of named servers with a plausible usage, with their neighbours in their series.
SELECT trace_id, server_name, resource_name, published_at, usage_percent, ip_address, level,
       row_number() OVER series AS position,
       lag(published_at) OVER series AS previous_at,
       lag(level) OVER series AS previous_level,
       lead(published_at) OVER series AS next_at,
       lead(level) OVER series AS next_level
FROM (
    SELECT DISTINCT *,
           CASE WHEN usage_percent >= 90 THEN 'critical' WHEN usage_percent >= 80 THEN 'warning'
                WHEN usage_percent >= 70 THEN 'info' ELSE 'normal' END AS level
    FROM metric_history
    WHERE server_name IS NOT NULL AND usage_percent BETWEEN 0 AND 100
)
WINDOW series AS (PARTITION BY server_name, resource_name ORDER BY published_at, trace_id)
