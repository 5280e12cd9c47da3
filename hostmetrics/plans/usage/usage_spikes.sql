SELECT trace_id, server_name, resource_name, published_at, usage_percent,
       avg(usage_percent) OVER baseline AS baseline_mean, if(usage_percent > baseline_mean, 'up', 'down') AS direction
FROM archive_readings
WINDOW baseline AS (PARTITION BY server_name, resource_name ORDER BY position ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY position > 20
    AND abs(usage_percent - baseline_mean) > greatest(10, 4 * stddev_samp(usage_percent) OVER baseline)
