WITH mended AS (
    SELECT DISTINCT *,
           regexp_replace(trim(server_name, ' '), '^[Ss][Ee][Rr][Vv][Ee][Rr]-([0-9]+)$', 'Server-\1') AS server,
           CASE translate(trim(resource_name, ' '), 'CDEIKMOPRSUY', 'cdeikmoprsuy')
               WHEN 'cpu' THEN 'CPU' WHEN 'memory' THEN 'Memory' WHEN 'disk' THEN 'Disk' END AS resource,
           CASE WHEN usage_percent >= 90 THEN 'critical' WHEN usage_percent >= 80 THEN 'warning'
                WHEN usage_percent >= 70 THEN 'info' ELSE 'normal' END AS level,
           CASE WHEN coalesce(server, '') = '' THEN 'no_server'
                WHEN resource IS NULL THEN 'bad_resource'
                WHEN NOT coalesce(usage_percent BETWEEN 0 AND 100, false) THEN 'bad_usage' END AS fault
    FROM metric_history
)
SELECT trace_id, published_at, if(fault IS NULL, resource, mended.resource_name) AS resource_name, usage_percent,
       if(fault IS NULL, level, mended.alert_level) AS alert_level,
       if(fault IS NULL, server, mended.server_name) AS server_name, ip_address,
       coalesce(fault, if(server = mended.server_name AND resource = mended.resource_name
                          AND level = mended.alert_level, 'unchanged', 'repaired')) AS outcome
FROM mended
