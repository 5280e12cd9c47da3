SELECT outage_id, outage.host_id, started_at, count(usage) AS readings, max(usage) AS peak_usage,
       min(sampled_at) FILTER (usage >= 80) AS first_warning_at,
       min(sampled_at) FILTER (usage >= 90) AS first_critical_at,
       first(resource_name ORDER BY sampled_at, resource_rank) FILTER (usage >= 90) AS first_critical_resource,
       epoch_us(started_at) - epoch_us(first_critical_at) AS lead_micros
FROM host_outages outage LEFT JOIN sample_readings reading
  ON reading.host_id = outage.host_id AND sampled_at >= started_at - INTERVAL 30 MINUTE AND sampled_at < started_at
GROUP BY outage_id, outage.host_id, started_at
