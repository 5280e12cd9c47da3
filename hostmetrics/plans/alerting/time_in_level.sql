WITH held AS (
    SELECT *, least(next_at, published_at + INTERVAL 120 SECOND) AS held_until,
           unnest([published_at::DATE, published_at::DATE + 1]) AS level_day
    FROM archive_readings
),
split AS (
    SELECT *, epoch_us(least(held_until, level_day + INTERVAL 1 DAY))
              - epoch_us(greatest(published_at, level_day::TIMESTAMP)) AS micros
    FROM held
)
SELECT server_name, resource_name, level_day,
       sum(if(level = 'normal', micros, 0))::BIGINT AS normal_micros,
       sum(if(level = 'info', micros, 0))::BIGINT AS info_micros,
       sum(if(level = 'warning', micros, 0))::BIGINT AS warning_micros,
       sum(if(level = 'critical', micros, 0))::BIGINT AS critical_micros,
       critical_micros / sum(micros) AS critical_share
FROM split
WHERE micros > 0
GROUP BY server_name, resource_name, level_day
