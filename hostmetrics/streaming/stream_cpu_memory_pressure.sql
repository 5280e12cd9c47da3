SELECT cpu.trace_id, server_name, cpu.published_at, cpu.usage_percent AS cpu_percent, count(*) AS memory_readings,
       max(memory.usage_percent) AS peak_memory_percent
FROM archive_readings cpu JOIN archive_readings memory USING (server_name)
WHERE cpu.resource_name = 'CPU' AND cpu.usage_percent >= 90
  AND memory.resource_name = 'Memory' AND memory.usage_percent >= 80
  AND abs(epoch_us(cpu.published_at) - epoch_us(memory.published_at)) <= 120000000
GROUP BY ALL
