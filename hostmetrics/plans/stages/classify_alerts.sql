SELECT sample_id, resource_name, usage_percent, alert_level FROM sample_metrics
