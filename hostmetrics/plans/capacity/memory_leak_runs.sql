WITH flagged AS (
    SELECT *, mem_free_bytes < lag(mem_free_bytes) OVER w AND mem_total_bytes = lag(mem_total_bytes) OVER w
              AND sampled_at <= lag(sampled_at) OVER w + INTERVAL 5 MINUTE AS falls
    FROM located_samples
    WHERE mem_total_bytes > 0 AND mem_free_bytes BETWEEN 0 AND mem_total_bytes
    WINDOW w AS (PARTITION BY host_id ORDER BY sampled_at, sample_id)
),
numbered AS (
    SELECT *, sum(if(falls, 0, 1)) OVER (PARTITION BY host_id ORDER BY sampled_at, sample_id) AS run FROM flagged
)
SELECT arg_max(sample_id, mem_free_bytes) AS first_sample_id, host_id, min(sampled_at) AS started_at,
       max(sampled_at) AS ended_at, count(*) AS samples,
       max(mem_free_bytes) - min(mem_free_bytes) AS leaked_bytes, min(mem_free_bytes) AS remaining_bytes
FROM numbered
GROUP BY host_id, run
HAVING count(*) >= 20
