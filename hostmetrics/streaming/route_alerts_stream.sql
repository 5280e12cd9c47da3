WITH alerts AS (
    SELECT DISTINCT trace_id, published_at, server_name, resource_name, usage_percent
    FROM decoded_messages
    WHERE msg_type = 'SYSTEM_METRICS' AND published_at IS NOT NULL AND usage_percent BETWEEN 80 AND 100
)
SELECT if(usage_percent >= 90, 'alerts-critical', 'alerts-warning') AS topic, server_name AS msg_key, alerts.*,
       site, rack, host_role
FROM alerts LEFT JOIN host_placements ON printf('Server-%02d', host_id) = server_name AND valid_from <= published_at
QUALIFY row_number() OVER (
    PARTITION BY trace_id, published_at, server_name, resource_name, usage_percent
    ORDER BY valid_from DESC, placement_id DESC
) = 1
