SELECT sample_id, usage_percent AS disk_percent FROM sample_metrics WHERE resource_name = 'Disk'
