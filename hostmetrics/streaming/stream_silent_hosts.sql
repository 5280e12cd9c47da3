WITH signs AS (
    SELECT host_id, sampled_at AS last_seen_at,
           lead(sampled_at) OVER (PARTITION BY host_id ORDER BY sampled_at) AS resumed_at,
           max(sampled_at) OVER () AS stream_end
    FROM located_samples
)
SELECT host_id, last_seen_at, resumed_at,
       epoch_us(coalesce(resumed_at, stream_end)) - epoch_us(last_seen_at) AS silent_micros
FROM signs
WHERE silent_micros > 180000000
