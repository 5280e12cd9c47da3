-- The valid topic records with their header and body fields.
SELECT *,
       envelope ->> '$.header.type' AS msg_type,
       envelope ->> '$.header.source' AS msg_source,
       envelope ->> '$.header.traceId' AS trace_id,
       envelope ->> '$.header.timestamp' AS header_time,
       CASE WHEN regexp_full_match(header_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN try_cast(left(header_time, 26) AS TIMESTAMP) END AS published_at,
       envelope ->> '$.header.version' AS msg_version,
       envelope ->> '$.body.resourceName' AS resource_name,
       try_cast(envelope ->> '$.body.usagePercent' AS DOUBLE) AS usage_percent,
       envelope ->> '$.body.alertLevel' AS alert_level,
       envelope ->> '$.body.serverName' AS server_name,
       envelope ->> '$.body.ipAddress' AS ip_address
FROM unwrapped_records
WHERE json_type(envelope, '$.header') = 'OBJECT'
  AND json_type(envelope, '$.body') = 'OBJECT'
  AND coalesce(json_type(envelope, '$.body.usagePercent'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
