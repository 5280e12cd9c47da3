SELECT 'system-resource-metrics' AS topic, server_name AS msg_key, plain_value AS msg_value FROM sample_messages
