WITH latest AS (
    SELECT date_trunc('hour', sampled_at) AS hour_start, resource_name, total, free
    FROM (
        SELECT *, unnest(['Memory', 'Disk']) AS resource_name, unnest([mem_total_bytes, disk_total_bytes]) AS total,
               unnest([mem_free_bytes, disk_usable_bytes]) AS free
        FROM located_samples
    )
    WHERE total > 0 AND free BETWEEN 0 AND total
    QUALIFY row_number() OVER (
        PARTITION BY hour_start, resource_name, host_id ORDER BY sampled_at DESC, sample_id DESC
    ) = 1
)
SELECT hour_start, resource_name, count(*) AS hosts, sum(total)::DECIMAL(38, 0) AS total_bytes,
       sum(total - free)::DECIMAL(38, 0) AS used_bytes, 100 * sum(total - free) / sum(total) AS used_percent
FROM latest
GROUP BY ALL
