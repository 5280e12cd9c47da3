WITH points AS (
    SELECT server_name, resource_name,
           (epoch_us(published_at) - (epoch_us(published_at) % 1000 + 1000) % 1000) // 1000 AS epoch_millis,
           floor(arg_max(usage_percent, position) * 1e3 + 0.5)::BIGINT AS thousandths
    FROM archive_readings
    GROUP BY ALL
)
SELECT server_name, resource_name, epoch_millis,
       'host_resource_usage_percent{resource="'
       || replace(replace(replace(resource_name, '\', '\\'), '"', '\"'), chr(10), '\n') || '",server="'
       || replace(replace(replace(server_name, '\', '\\'), '"', '\"'), chr(10), '\n') || '"} '
       || thousandths * 0.001 || ' ' || epoch_millis * 0.001 AS line_text
FROM points
