SELECT partition_no, log_offset, rule_name
FROM (
    SELECT partition_no, log_offset, unnest(
        CASE WHEN NOT is_valid THEN ['undecodable']
             WHEN msg_type IS DISTINCT FROM 'SYSTEM_METRICS' THEN ['other_type']
             ELSE [
                 if(regexp_full_match(trace_id, '[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}'), NULL, 'bad_trace_id'),
                 if(published_at IS NOT NULL, NULL, 'bad_timestamp'),
                 if(resource_name IN ('CPU', 'Memory', 'Disk'), NULL, 'bad_resource'),
                 if(usage_percent BETWEEN 0 AND 100, NULL, 'bad_usage'),
                 if(usage_percent IS NULL OR alert_level = CASE
                     WHEN usage_percent >= 90 THEN 'critical' WHEN usage_percent >= 80 THEN 'warning'
                     WHEN usage_percent >= 70 THEN 'info' ELSE 'normal' END, NULL, 'wrong_level'),
                 if(msg_key = encode(server_name), NULL, 'wrong_key')
             ] END
    ) AS rule_name
    FROM read_metrics JOIN topic_records USING (partition_no, log_offset)
)
WHERE rule_name IS NOT NULL
