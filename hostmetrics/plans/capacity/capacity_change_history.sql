WITH flagged AS (
    SELECT *, mem_total_bytes = lag(mem_total_bytes) OVER w AND disk_total_bytes = lag(disk_total_bytes) OVER w AS same
    FROM located_samples
    WHERE mem_total_bytes > 0 AND disk_total_bytes > 0
    WINDOW w AS (PARTITION BY host_id ORDER BY sampled_at, sample_id)
),
numbered AS (
    SELECT *, (sum(if(same, 0, 1)) OVER (PARTITION BY host_id ORDER BY sampled_at, sample_id))::BIGINT AS version_no
    FROM flagged
)
SELECT host_id, version_no, mem_total_bytes, disk_total_bytes, min(sampled_at) AS valid_from,
       lead(min(sampled_at)) OVER (PARTITION BY host_id ORDER BY version_no) AS valid_to, count(*) AS samples
FROM numbered
GROUP BY host_id, version_no, mem_total_bytes, disk_total_bytes
