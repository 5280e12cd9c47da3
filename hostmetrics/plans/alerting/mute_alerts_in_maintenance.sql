SELECT trace_id, reading.server_name, reading.resource_name, published_at, usage_percent,
       count(window_id) > 0 AS is_muted, count(window_id) AS covering_windows, min(window_id) AS window_id
FROM archive_readings reading LEFT JOIN maintenance_windows maintenance
  ON maintenance.server_name = reading.server_name
 AND coalesce(maintenance.resource_name = reading.resource_name, true)
 AND starts_at <= published_at AND coalesce(ends_at > published_at, true)
WHERE usage_percent >= 80
GROUP BY ALL
