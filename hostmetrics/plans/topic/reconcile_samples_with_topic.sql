WITH candidates AS MATERIALIZED (
    SELECT server_name, published_at, usage_percent
    FROM decoded_messages
    WHERE resource_name = 'CPU' AND usage_percent IS NOT NULL
),
matches AS (
    SELECT host_id, sampled_at, abs(cpu_ratio * 100 - usage_percent) AS difference
    FROM located_samples LEFT JOIN candidates
      ON server_name = printf('Server-%02d', host_id)
     AND published_at BETWEEN sampled_at - INTERVAL 30 SECOND AND sampled_at + INTERVAL 30 SECOND
    WHERE cpu_ratio BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY sample_id ORDER BY abs(epoch_us(published_at) - epoch_us(sampled_at)), published_at, usage_percent
    ) = 1
)
SELECT host_id, sampled_at::DATE AS sample_day, count(*) AS samples, count(difference) AS matched,
       avg(difference) AS mean_difference
FROM matches
GROUP BY ALL
