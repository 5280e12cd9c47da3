WITH top_ten AS (
    SELECT reading_day, resource_name,
           row_number() OVER (
               PARTITION BY reading_day, resource_name ORDER BY criticals DESC, peak_usage DESC, server_name
           )::INTEGER AS place,
           server_name, readings, criticals, peak_usage
    FROM (
        SELECT published_at::DATE AS reading_day, resource_name, server_name, count(*) AS readings,
               count(*) FILTER (usage_percent >= 90) AS criticals, max(usage_percent) AS peak_usage
        FROM archive_readings
        GROUP BY ALL
    )
    QUALIFY place <= 10
)
SELECT today.*, yesterday.place AS previous_place
FROM top_ten today LEFT JOIN top_ten yesterday
  ON yesterday.reading_day = today.reading_day - 1
 AND yesterday.resource_name = today.resource_name AND yesterday.server_name = today.server_name
