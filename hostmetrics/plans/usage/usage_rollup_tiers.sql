SELECT tier, host_id, resource_name, time_bucket(span, sampled_at) AS bucket_start, count(*) AS readings,
       min(usage) AS min_usage, max(usage) AS max_usage, avg(usage) AS mean_usage,
       last(usage ORDER BY sampled_at, sample_id) AS last_usage, count(*) FILTER (usage >= 70) AS alerts
FROM (
    SELECT *, unnest(['5m', '1h', '1d']) AS tier, unnest([INTERVAL 5 MINUTE, INTERVAL 1 HOUR, INTERVAL 1 DAY]) AS span
    FROM sample_readings
)
GROUP BY ALL
