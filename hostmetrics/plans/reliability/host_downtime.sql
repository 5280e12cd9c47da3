WITH merged AS (
    SELECT host_id, tickets, epoch_us(ended_at) - epoch_us(started_at) AS down,
           epoch_us(lead(started_at) OVER (PARTITION BY host_id ORDER BY started_at)) - epoch_us(ended_at) AS up
    FROM merged_outages
)
SELECT host_id, sum(tickets)::BIGINT AS tickets, count(*) AS outages, sum(down)::BIGINT AS downtime_micros,
       avg(down) AS mean_repair_micros, avg(up) AS mean_uptime_micros
FROM merged
GROUP BY host_id
