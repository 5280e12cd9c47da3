SELECT sample_id, usage_percent AS memory_percent FROM sample_metrics WHERE resource_name = 'Memory'
