WITH disks AS (
    SELECT host_id, sampled_at, disk_total_bytes,
           (disk_total_bytes - disk_usable_bytes) / disk_total_bytes * 100 AS usage,
           first(sampled_at) OVER newest_first AS last_sampled_at,
           first(disk_total_bytes) OVER newest_first AS last_total,
           (epoch_us(sampled_at) - epoch_us(last_sampled_at)) / 86400000000 AS days
    FROM located_samples
    WHERE disk_total_bytes > 0 AND disk_usable_bytes BETWEEN 0 AND disk_total_bytes
    WINDOW newest_first AS (PARTITION BY host_id ORDER BY sampled_at DESC, sample_id DESC)
)
SELECT host_id, count(*) AS samples, last_sampled_at, regr_slope(usage, days) AS growth_per_day,
       regr_intercept(usage, days) AS fitted_usage,
       greatest((90 - fitted_usage) / growth_per_day, 0) AS days_to_critical,
       greatest((100 - fitted_usage) / growth_per_day, 0) AS days_to_full
FROM disks
WHERE disk_total_bytes = last_total AND days >= -7
GROUP BY host_id, last_sampled_at
HAVING samples >= 30 AND min(days) <= -0.5 AND growth_per_day > 0.01
