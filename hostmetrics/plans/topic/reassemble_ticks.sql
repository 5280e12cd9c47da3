WITH slotted AS (
    SELECT DISTINCT *, list_position(['CPU', 'Memory', 'Disk'], resource_name) AS slot
    FROM metric_history
    WHERE server_name IS NOT NULL AND slot IS NOT NULL
),
flagged AS (
    SELECT *, slot > lag(slot) OVER w AND published_at <= lag(published_at) OVER w + INTERVAL 1 SECOND AS continues
    FROM slotted
    WINDOW w AS (PARTITION BY server_name ORDER BY published_at, slot, trace_id)
),
numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY server_name ORDER BY published_at, slot, trace_id) AS tick
    FROM flagged
)
SELECT arg_min(trace_id, slot) AS first_trace_id, server_name, min(published_at) AS tick_at,
       max(usage_percent) FILTER (slot = 1) AS cpu_percent,
       max(usage_percent) FILTER (slot = 2) AS memory_percent,
       max(usage_percent) FILTER (slot = 3) AS disk_percent,
       count(*) AS messages, count(*) = 3 AS is_complete
FROM numbered
GROUP BY server_name, tick
