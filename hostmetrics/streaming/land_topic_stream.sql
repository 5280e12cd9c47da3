SELECT trace_id, published_at, resource_name, usage_percent, alert_level, server_name, ip_address,
       partition_no, log_offset
FROM decoded_messages
WHERE msg_type = 'SYSTEM_METRICS' AND trace_id <> '' AND published_at IS NOT NULL AND resource_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY appended_at, partition_no, log_offset) = 1
