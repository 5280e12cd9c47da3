SELECT DISTINCT *, false AS is_new FROM metric_history
UNION ALL
SELECT * EXCLUDE (partition_no, log_offset), true
FROM land_topic_stream
WHERE trace_id NOT IN (SELECT trace_id FROM metric_history)
