WITH sections AS (
    SELECT partition_no, log_offset, appended_at, section, json_extract(envelope, '$.' || section) AS content,
           if(json_type(envelope, '$.header.version') = 'VARCHAR', envelope ->> '$.header.version', 'unknown')
               AS msg_version
    FROM (SELECT *, unnest(['header', 'body']) AS section FROM unwrapped_records)
    WHERE json_type(content) = 'OBJECT'
),
members AS (
    SELECT *, unnest(json_keys(content)) AS field_name, unnest(json_type(content, '$.*')) AS kind,
           generate_subscripts(json_keys(content), 1) AS position
    FROM sections
),
last_values AS (
    SELECT * FROM members
    QUALIFY position = max(position) OVER (PARTITION BY partition_no, log_offset, section, field_name)
)
SELECT msg_version, section, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(appended_at) AS first_seen, max(appended_at) AS last_seen,
       if(section = 'header',
          field_name IN ('type', 'source', 'traceId', 'timestamp', 'version'),
          field_name IN ('resourceName', 'usagePercent', 'alertLevel', 'serverName', 'ipAddress')) AS is_known
FROM last_values
GROUP BY ALL
