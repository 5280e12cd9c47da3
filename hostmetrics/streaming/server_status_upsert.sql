SELECT server_name, resource_name, published_at, usage_percent, alert_level, ip_address
FROM decoded_messages
WHERE server_name IS NOT NULL AND resource_name IS NOT NULL AND published_at IS NOT NULL AND usage_percent IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY server_name, resource_name ORDER BY published_at DESC, partition_no DESC, log_offset DESC
) = 1
