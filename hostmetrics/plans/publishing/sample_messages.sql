-- Every metric record with its repeatable envelope.
SELECT *,
       md5(sample_id || '|' || resource_name) AS digest,
       concat_ws('-', digest[1:8], digest[9:12], '3' || digest[14:16], '8' || digest[18:20], digest[21:32]) AS trace_id,
       {type: 'SYSTEM_METRICS', source: 'resource-service', traceId: trace_id,
        timestamp: regexp_replace(strftime(sampled_at, '%Y-%m-%dT%H:%M:%S.%f'), '[.]?0*$', ''),
        version: 'v1'} AS header,
       {resourceName: resource_name, usagePercent: usage_percent, alertLevel: alert_level,
        serverName: server_name, ipAddress: ip_address} AS body,
       to_json({header: header, body: body})::VARCHAR AS plain_value
FROM sample_metrics
