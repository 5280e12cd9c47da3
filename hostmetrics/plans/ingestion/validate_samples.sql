SELECT sample_id, rule_name, host_id, deliveries
FROM (
    SELECT *, unnest([
        if(host_id IS NOT NULL, NULL, 'missing_host'),
        if(sampled_at >= TIMESTAMP '2000-01-01', NULL, 'bad_time'),
        if(subnet BETWEEN 0 AND 255, NULL, 'bad_subnet'),
        if(cpu_ratio BETWEEN 0 AND 1, NULL, 'bad_cpu'),
        if(mem_total_bytes > 0 AND mem_free_bytes BETWEEN 0 AND mem_total_bytes, NULL, 'bad_memory'),
        if(disk_total_bytes > 0 AND disk_usable_bytes BETWEEN 0 AND disk_total_bytes, NULL, 'bad_disk'),
        if(EXISTS (
            SELECT 1 FROM host_samples other
            WHERE other.host_id = own.host_id AND other.sampled_at = own.sampled_at AND other.sample_id < own.sample_id
        ), 'same_instant', NULL)
    ]) AS rule_name
    FROM (SELECT *, count(*) AS deliveries FROM host_samples GROUP BY ALL) own
)
WHERE rule_name IS NOT NULL
