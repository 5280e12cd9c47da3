-- What a consolidation plan starts from.
SELECT host_id, site,
    list_sort(list(cpu_ratio))[(95 * count(*) + 99) // 100] AS cpu_demand,
    list_sort(list(mem_total_bytes - mem_free_bytes))[(95 * count(*) + 99) // 100] AS memory_demand,
    arg_max(mem_total_bytes, (sampled_at, sample_id)) AS memory_capacity
FROM located_samples LEFT JOIN current_placements USING (host_id)
WHERE cpu_ratio BETWEEN 0 AND 1 AND mem_total_bytes > 0 AND mem_free_bytes BETWEEN 0 AND mem_total_bytes
GROUP BY host_id, site
