-- Three rows per sample with the unrounded usage of each resource.
SELECT sample_id, sampled_at, host_id, subnet, unnest(resources, recursive := true)
FROM (
    SELECT *, [
        {resource_name: 'CPU', resource_rank: 0, total: 1, x: cpu_ratio * 100},
        {resource_name: 'Memory', resource_rank: 1, total: mem_total_bytes,
         x: (mem_total_bytes::HUGEINT - mem_free_bytes)::DOUBLE / nullif(mem_total_bytes, 0) * 100},
        {resource_name: 'Disk', resource_rank: 2, total: disk_total_bytes,
         x: (disk_total_bytes::HUGEINT - disk_usable_bytes)::DOUBLE / nullif(disk_total_bytes, 0) * 100}
    ] AS resources
    FROM host_samples
)
