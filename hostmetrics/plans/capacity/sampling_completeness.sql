WITH ticks AS (
    SELECT host_id, sampled_at::DATE AS sample_day, deliveries, date_trunc('minute', sampled_at) AS clock_minute,
           epoch_us(sampled_at) - epoch_us(lag(sampled_at) OVER (PARTITION BY host_id, sample_day ORDER BY sampled_at))
               AS gap,
           max(sampled_at) OVER (PARTITION BY host_id ORDER BY sample_id) > sampled_at AS is_late
    FROM (SELECT sample_id, host_id, sampled_at, count(*) AS deliveries FROM host_samples GROUP BY ALL)
    WHERE host_id IS NOT NULL AND sampled_at IS NOT NULL
)
SELECT host_id, sample_day, count(*) AS samples, sum(deliveries - 1)::BIGINT AS repeats,
       count(DISTINCT clock_minute) AS minutes_seen,
       date_diff('minute', min(clock_minute), max(clock_minute)) + 1 - minutes_seen AS minutes_missed,
       coalesce(max(gap), 0) AS longest_gap_micros, count(*) FILTER (is_late) AS late_samples
FROM ticks
GROUP BY host_id, sample_day
