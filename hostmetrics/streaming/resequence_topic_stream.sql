WITH judged AS (
    SELECT *, CASE
        WHEN server_name IS NULL OR published_at IS NULL THEN 'unusable'
        WHEN abs(epoch_us(published_at) - epoch_us(appended_at)) > 600000000 THEN 'untimely'
    END AS fault
    FROM topic_records JOIN read_metrics USING (partition_no, log_offset)
), decided AS (
    SELECT *, coalesce(fault, if(
        row_number() OVER (PARTITION BY fault, msg_value ORDER BY appended_at, partition_no, log_offset) > 1,
        'retry', 'forwarded'
    )) AS outcome
    FROM judged
)
SELECT partition_no, log_offset, outcome, trace_id, server_name, resource_name, published_at,
    if(outcome = 'forwarded', row_number() OVER (
        PARTITION BY outcome, server_name
        ORDER BY published_at, list_position(['CPU', 'Memory', 'Disk'], resource_name) NULLS LAST,
            appended_at, partition_no, log_offset
    ), NULL) AS send_order
FROM decided
