SELECT sample_id, usage_percent AS cpu_percent FROM sample_metrics WHERE resource_name = 'CPU'
