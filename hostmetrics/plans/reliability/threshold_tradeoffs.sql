WITH worst AS (SELECT sample_id, host_id, sampled_at, max(usage) AS usage FROM sample_readings GROUP BY ALL),
alarms AS (
    SELECT sample_id, outage_id, unnest(range(floor(usage)::INTEGER + 1))::INTEGER AS threshold
    FROM worst LEFT JOIN merged_outages outage
      ON outage.host_id = worst.host_id AND started_at > sampled_at AND started_at <= sampled_at + INTERVAL 10 MINUTE
)
SELECT threshold, count(DISTINCT sample_id) AS alarms,
       count(DISTINCT sample_id) FILTER (outage_id IS NOT NULL) AS true_alarms,
       count(DISTINCT outage_id) AS announced_outages,
       true_alarms / nullif(count(DISTINCT sample_id), 0) AS precision,
       announced_outages / (SELECT nullif(count(*), 0) FROM merged_outages) AS recall
FROM (SELECT unnest(range(101))::INTEGER AS threshold) LEFT JOIN alarms USING (threshold)
GROUP BY threshold
