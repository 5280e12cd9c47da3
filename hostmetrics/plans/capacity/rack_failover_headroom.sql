WITH latest AS (
    SELECT *, date_trunc('hour', sampled_at) AS hour_start
    FROM located_samples
    WHERE cpu_ratio BETWEEN 0 AND 1 AND mem_total_bytes > 0 AND mem_free_bytes BETWEEN 0 AND mem_total_bytes
    QUALIFY row_number() OVER (PARTITION BY host_id, hour_start ORDER BY sampled_at DESC, sample_id DESC) = 1
),
placed AS (
    SELECT latest.*, host_role, site, rack
    FROM latest JOIN host_placements entry ON entry.host_id = latest.host_id AND valid_from <= sampled_at
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY valid_from DESC, placement_id DESC) = 1
        AND host_role || site || rack IS NOT NULL
),
trials AS (
    SELECT lost.*, cpu_ratio, mem_total_bytes, mem_free_bytes,
           host.site != lost.site OR host.rack != lost.rack AS survives
    FROM (SELECT DISTINCT hour_start, host_role, site, rack FROM placed) lost
    JOIN placed host USING (hour_start, host_role)
)
SELECT hour_start, host_role, site, rack, count(*) FILTER (NOT survives) AS lost_hosts,
       count(*) FILTER (survives) AS surviving_hosts,
       100 * sum(cpu_ratio) / nullif(surviving_hosts, 0) AS cpu_percent,
       100 * sum(mem_total_bytes - mem_free_bytes) / sum(mem_total_bytes) FILTER (survives) AS memory_percent
FROM trials
GROUP BY hour_start, host_role, site, rack
