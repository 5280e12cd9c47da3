WITH distinct_readings AS (
    SELECT DISTINCT trace_id, server_name, resource_name, published_at, usage_percent
    FROM decoded_messages
    WHERE server_name IS NOT NULL AND resource_name IS NOT NULL AND published_at IS NOT NULL
      AND usage_percent BETWEEN 0 AND 100
)
SELECT server_name, resource_name, window_start, count(*) AS readings,
       count(*) FILTER (usage_percent >= 90) AS criticals, avg(usage_percent) AS mean_usage,
       max(usage_percent) AS max_usage
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, published_at) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM distinct_readings
)
GROUP BY ALL
