WITH hosts AS (
    SELECT host_id, count(*) AS samples,
           list_sort(list(mem_total_bytes - mem_free_bytes))[(95 * count(*) + 99) // 100] AS p95_used_bytes,
           last(mem_total_bytes ORDER BY sampled_at, sample_id) AS current_bytes
    FROM located_samples
    WHERE mem_total_bytes > 0 AND mem_free_bytes BETWEEN 0 AND mem_total_bytes
    GROUP BY host_id
    HAVING count(*) >= 60
)
SELECT host_id, samples, p95_used_bytes, current_bytes, min(gib)::BIGINT AS recommended_gib,
       CASE sign(min(gib) * 1073741824 - current_bytes) WHEN 1 THEN 'grow' WHEN -1 THEN 'shrink' ELSE 'keep' END
           AS advice
FROM (SELECT *, 1::HUGEINT << unnest(range(40)) AS gib FROM hosts)
WHERE p95_used_bytes::HUGEINT * 100 < gib * 1073741824 * 70
GROUP BY host_id, samples, p95_used_bytes, current_bytes
