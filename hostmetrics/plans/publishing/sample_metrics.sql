SELECT sample_id, sampled_at, resource_name,
       CASE WHEN isnan(x) THEN 0 ELSE floor(x * 1e3 + 5e-1) / 1e3 END AS usage_percent,
       CASE WHEN usage_percent >= 90 THEN 'critical' WHEN usage_percent >= 80 THEN 'warning'
            WHEN usage_percent >= 70 THEN 'info' WHEN usage_percent < 70 THEN 'normal' END AS alert_level,
       printf('Server-%02d', host_id) AS server_name,
       printf('192.168.%d.204', subnet) AS ip_address
FROM raw_percentages
