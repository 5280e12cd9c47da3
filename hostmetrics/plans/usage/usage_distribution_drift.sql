WITH both_days AS (
    SELECT resource_name, usage_percent, unnest([published_at::DATE, published_at::DATE + 1]) AS reading_day,
           unnest([true, false]) AS is_today
    FROM archive_readings
),
shares AS (
    SELECT *,
           count(*) FILTER (is_today) OVER up_to / count(*) FILTER (is_today) OVER pair AS share_today,
           count(*) FILTER (NOT is_today) OVER up_to / count(*) FILTER (NOT is_today) OVER pair AS share_before
    FROM both_days
    WINDOW pair AS (PARTITION BY resource_name, reading_day),
           up_to AS (PARTITION BY resource_name, reading_day ORDER BY usage_percent)
)
SELECT resource_name, reading_day,
       count(*) FILTER (is_today) AS readings, count(*) FILTER (NOT is_today) AS previous_readings,
       avg(usage_percent) FILTER (is_today) AS mean_usage,
       avg(usage_percent) FILTER (NOT is_today) AS previous_mean_usage,
       max(abs(share_today - share_before)) AS distance
FROM shares
GROUP BY ALL
HAVING readings > 0 AND previous_readings > 0
