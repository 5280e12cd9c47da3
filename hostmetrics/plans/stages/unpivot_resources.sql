SELECT sample_id, server_name, ip_address, resource_name, usage_percent FROM sample_metrics
