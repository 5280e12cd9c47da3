SELECT trace_id, server_name, resource_name, published_at AS changed_at, previous_at,
       previous_level AS from_level, level AS to_level,
       list_position(['normal', 'info', 'warning', 'critical'], level)
           > list_position(['normal', 'info', 'warning', 'critical'], previous_level) AS is_escalation,
       usage_percent
FROM archive_readings
WHERE level <> previous_level
