SELECT trace_id, server_name, resource_name, published_at,
       avg(usage_percent) OVER (series RANGE 299999999 PRECEDING) AS mean_5m,
       avg(usage_percent) OVER (series RANGE 899999999 PRECEDING) AS mean_15m,
       avg(usage_percent) OVER (series RANGE 3599999999 PRECEDING) AS mean_60m,
       max(usage_percent) OVER (series RANGE 899999999 PRECEDING) AS max_15m,
       count(*) OVER (series RANGE 899999999 PRECEDING) AS readings_15m
FROM archive_readings
WINDOW series AS (PARTITION BY server_name, resource_name ORDER BY epoch_us(published_at))
