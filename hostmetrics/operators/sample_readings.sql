-- The plausible usages of every distinct sample that has a host and a time.
SELECT DISTINCT sample_id, sampled_at, host_id, resource_name, resource_rank, x,
       floor(x * 1e3 + 5e-1) / 1e3 AS usage,
       CASE WHEN usage >= 90 THEN 'critical' WHEN usage >= 80 THEN 'warning' WHEN usage >= 70 THEN 'info'
            ELSE 'normal' END AS level
FROM raw_percentages
WHERE host_id IS NOT NULL AND sampled_at IS NOT NULL AND total > 0 AND x BETWEEN 0 AND 100
