SELECT trace_id, count(*) AS deliveries, count(DISTINCT partition_no) AS partitions,
       min(appended_at) AS first_appended_at, max(appended_at) AS last_appended_at,
       count(DISTINCT (resource_name, usage_percent, alert_level, server_name, ip_address)) AS bodies,
       bodies > 1 AS is_conflict
FROM decoded_messages
WHERE trace_id <> ''
GROUP BY trace_id
HAVING count(*) > 1
