SELECT sample_id, cpu_percent, memory_percent, disk_percent
FROM cpu_usage
JOIN (SELECT DISTINCT * FROM memory_usage) USING (sample_id)
JOIN (SELECT DISTINCT * FROM disk_usage) USING (sample_id)
