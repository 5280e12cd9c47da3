SELECT trace_id, 'system-resource-metrics' AS topic, server_name AS msg_key,
       row_number() OVER (
           PARTITION BY server_name
           ORDER BY published_at, list_position(['CPU', 'Memory', 'Disk'], resource_name) NULLS LAST, trace_id
       ) AS send_order,
       to_json(to_json({
           header: {type: 'SYSTEM_METRICS', source: 'resource-service', traceId: trace_id,
                    timestamp: regexp_replace(strftime(published_at, '%Y-%m-%dT%H:%M:%S.%f'), '[.]?0*$', ''),
                    version: 'v1'},
           body: {resourceName: resource_name, usagePercent: usage_percent, alertLevel: alert_level,
                  serverName: server_name, ipAddress: ip_address}
       })::VARCHAR)::VARCHAR AS msg_value
FROM (SELECT DISTINCT * FROM metric_history)
