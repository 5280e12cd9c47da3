SELECT host_id, resource_name, date_trunc('hour', sampled_at) AS hour_start,
       count(*) FILTER (level = 'normal') AS normal_readings, count(*) FILTER (level = 'info') AS info_readings,
       count(*) FILTER (level = 'warning') AS warning_readings,
       count(*) FILTER (level = 'critical') AS critical_readings,
       avg(usage) AS mean_usage, max(usage) AS max_usage
FROM sample_readings
GROUP BY ALL
