WITH peaks AS (
    SELECT first(trace_id ORDER BY usage_percent DESC, published_at, trace_id) AS trace_id
    FROM metric_history
    WHERE usage_percent BETWEEN 0 AND 100
    GROUP BY server_name, resource_name, date_trunc('hour', published_at)
)
SELECT DISTINCT *,
       CASE WHEN published_at >= TIMESTAMP '2025-02-28' THEN 'recent'
            WHEN usage_percent BETWEEN 70 AND 100 THEN 'alert'
            ELSE 'hourly_peak' END AS kept_as
FROM metric_history
WHERE kept_as <> 'hourly_peak' OR trace_id IN (SELECT trace_id FROM peaks)
