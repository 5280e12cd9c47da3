SELECT partition_no, log_offset, message.topic IS NOT NULL AS is_valid,
       msg_type, msg_source, trace_id, published_at, msg_version,
       resource_name, usage_percent, alert_level, server_name, ip_address,
       CASE WHEN message.topic IS NULL THEN record.value_text END AS raw_text
FROM unwrapped_records record LEFT JOIN decoded_messages message USING (partition_no, log_offset)
