WITH placed AS (
    SELECT reading.*, coalesce(site, 'unknown') AS site, coalesce(rack, 'unknown') AS rack
    FROM sample_readings reading LEFT JOIN host_placements entry
      ON entry.host_id = reading.host_id AND valid_from <= sampled_at
    QUALIFY row_number() OVER (PARTITION BY sample_id, resource_name ORDER BY valid_from DESC, placement_id DESC) = 1
)
SELECT ['rack', 'site', 'fleet'][1 + grouping(site) + grouping(rack)] AS scope, site, rack, resource_name,
       count(*) AS readings, count(DISTINCT host_id) AS hosts, count(*) FILTER (usage >= 90) AS criticals,
       avg(usage) AS mean_usage
FROM placed
GROUP BY resource_name, ROLLUP (site, rack)
