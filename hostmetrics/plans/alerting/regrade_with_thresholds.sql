WITH graded AS (
    SELECT *, if(isnan(usage_percent), 0, usage_percent) AS usage, unnest([
        {threshold_set: 'strict', info: 60, warning: 75, critical: 85},
        {threshold_set: 'relaxed', info: 75, warning: 85, critical: 95},
        {threshold_set: 'quiet', info: 85, warning: 92, critical: 98}
    ], recursive := true)
    FROM (SELECT DISTINCT * FROM metric_history WHERE usage_percent IS NOT NULL)
)
SELECT threshold_set, resource_name,
       CASE WHEN usage >= 90 THEN 'critical' WHEN usage >= 80 THEN 'warning' WHEN usage >= 70 THEN 'info'
            ELSE 'normal' END AS default_level,
       CASE WHEN usage >= critical THEN 'critical' WHEN usage >= warning THEN 'warning' WHEN usage >= info THEN 'info'
            ELSE 'normal' END AS new_level,
       count(*) AS readings, count(DISTINCT server_name) AS servers
FROM graded
GROUP BY ALL
