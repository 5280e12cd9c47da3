WITH levels AS (
    SELECT located_samples.host_id,
           coalesce(max(level) FILTER (resource_name = 'CPU'), 'unknown') AS cpu_level,
           coalesce(max(level) FILTER (resource_name = 'Memory'), 'unknown') AS memory_level,
           coalesce(max(level) FILTER (resource_name = 'Disk'), 'unknown') AS disk_level,
           (count(*) FILTER (usage >= 80))::INTEGER AS pressed_resources
    FROM located_samples LEFT JOIN sample_readings USING (sample_id)
    GROUP BY sample_id, located_samples.host_id
)
SELECT cpu_level, memory_level, disk_level, pressed_resources, sum(n)::BIGINT AS samples, count(*) AS hosts,
       first(host_id ORDER BY n DESC, host_id) AS top_host_id
FROM (SELECT *, count(*) AS n FROM levels GROUP BY ALL)
GROUP BY ALL
