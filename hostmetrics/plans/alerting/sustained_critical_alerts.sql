-- A stretch ends with a reading below 80. It holds one alert if it holds three critical readings in a row.
WITH stretches AS (
    SELECT *,
           count(*) FILTER (usage_percent < 80) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stretch,
           count(*) FILTER (usage_percent >= 90) OVER (w ROWS 2 PRECEDING) = 3 AS is_third
    FROM archive_readings
    WINDOW w AS (PARTITION BY server_name, resource_name ORDER BY position)
),
alerting AS (
    SELECT * FROM stretches
    QUALIFY bool_or(is_third) OVER (PARTITION BY server_name, resource_name, stretch ORDER BY position)
)
SELECT arg_min(trace_id, position) AS opening_trace_id, server_name, resource_name, min(published_at) AS opened_at,
       max(published_at) FILTER (usage_percent < 80) AS cleared_at,
       count(*) FILTER (usage_percent >= 80) AS readings, max(usage_percent) AS peak_usage
FROM alerting
GROUP BY server_name, resource_name, stretch
