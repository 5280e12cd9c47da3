WITH moments AS (
    SELECT host_id, avg(cpu) AS mean_cpu, avg(memory) AS mean_memory, avg(disk) AS mean_disk,
           var_pop(cpu) + 1 AS a, covar_pop(cpu, memory) AS b, covar_pop(cpu, disk) AS c,
           var_pop(memory) + 1 AS d, covar_pop(memory, disk) AS e, var_pop(disk) + 1 AS f
    FROM complete_usage
    GROUP BY host_id
    HAVING count(*) >= 30
),
centred AS (
    SELECT *, cpu - mean_cpu AS x, memory - mean_memory AS y, disk - mean_disk AS z
    FROM complete_usage JOIN moments USING (host_id)
)
-- The inverse of the symmetric matrix (a b c, b d e, c e f) is its adjugate over its determinant.
SELECT sample_id, host_id, sampled_at, cpu AS cpu_usage, memory AS memory_usage, disk AS disk_usage,
       (x * x * (d * f - e * e) + y * y * (a * f - c * c) + z * z * (a * d - b * b)
        + 2 * (x * y * (c * e - b * f) + x * z * (b * e - c * d) + y * z * (b * c - a * e)))
       / (a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d)) AS score
FROM centred
WHERE score > 16
