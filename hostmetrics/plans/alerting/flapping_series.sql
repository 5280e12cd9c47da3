WITH bursts AS (
    SELECT server_name, resource_name, own.changed_at, count(*) AS burst
    FROM level_transitions own JOIN level_transitions other USING (server_name, resource_name)
    WHERE other.changed_at > own.changed_at - INTERVAL 15 MINUTE AND other.changed_at <= own.changed_at
    GROUP BY server_name, resource_name, own.changed_at, own.trace_id
)
SELECT server_name, resource_name, changed_at::DATE AS change_day, count(*) AS changes, max(burst) AS peak_burst,
       first(changed_at ORDER BY burst DESC, changed_at) AS peak_at
FROM bursts
GROUP BY ALL
HAVING max(burst) >= 4
