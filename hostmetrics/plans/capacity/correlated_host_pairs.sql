WITH minute_loads AS (
    SELECT rack, host_id, date_trunc('minute', sampled_at) AS clock_minute, avg(cpu_ratio) AS ratio
    FROM located_samples JOIN current_placements USING (host_id)
    WHERE cpu_ratio BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT a.host_id AS host_a, b.host_id AS host_b, rack, count(*) AS shared_minutes, corr(a.ratio, b.ratio) AS correlation
FROM minute_loads a JOIN minute_loads b USING (rack, clock_minute)
WHERE a.host_id < b.host_id
GROUP BY ALL
HAVING shared_minutes >= 30 AND correlation >= 0.7 AND least(stddev_pop(a.ratio), stddev_pop(b.ratio)) > 1e-15
