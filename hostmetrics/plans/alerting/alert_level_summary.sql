SELECT grouping(reading_day) = 0 AS by_day, grouping(resource_name) = 0 AS by_resource,
       grouping(alert_level) = 0 AS by_level, reading_day, resource_name, alert_level,
       count(*) AS readings, count(DISTINCT server_name) AS servers
FROM (SELECT DISTINCT *, published_at::DATE AS reading_day FROM metric_history)
GROUP BY CUBE (reading_day, resource_name, alert_level)
HAVING count(*) > 0
