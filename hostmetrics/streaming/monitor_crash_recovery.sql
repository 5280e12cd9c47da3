SELECT DISTINCT trace_id, sampled_at AS published_at, resource_name, usage_percent, alert_level, server_name, ip_address
FROM sample_messages
