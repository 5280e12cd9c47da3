SELECT if(host_id IS NULL, 'fleet', 'host') AS scope, sample_day, resource_name, host_id, count(*) AS readings,
       list_sort(list(usage))[(50 * count(*) + 99) // 100] AS p50,
       list_sort(list(usage))[(95 * count(*) + 99) // 100] AS p95,
       list_sort(list(usage))[(99 * count(*) + 99) // 100] AS p99
FROM (SELECT *, sampled_at::DATE AS sample_day FROM sample_readings)
GROUP BY sample_day, resource_name, ROLLUP (host_id)
