-- Distinct samples with three plausible usages, unrounded.
SELECT sample_id, host_id, sampled_at,
       max(x) FILTER (resource_name = 'CPU') AS cpu,
       max(x) FILTER (resource_name = 'Memory') AS memory,
       max(x) FILTER (resource_name = 'Disk') AS disk
FROM sample_readings
GROUP BY ALL
HAVING count(*) = 3
