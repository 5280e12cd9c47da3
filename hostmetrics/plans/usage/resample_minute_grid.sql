SELECT server_name, resource_name, grid_at, usage_percent, published_at AS read_at,
       published_at <= grid_at - INTERVAL 60 SECOND AS is_carried
FROM (SELECT *, date_trunc('minute', published_at) + to_minutes(unnest(range(6))) AS grid_at FROM archive_readings)
WHERE published_at > grid_at - INTERVAL 5 MINUTE AND published_at <= grid_at
QUALIFY position = max(position) OVER (PARTITION BY server_name, resource_name, grid_at)
