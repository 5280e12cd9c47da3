WITH series AS (
    SELECT server_name, resource_name,
           list_sort(coalesce(list(usage_percent) FILTER (published_at < TIMESTAMP '2025-03-01'), [])) AS training,
           coalesce(list(usage_percent) FILTER (published_at >= TIMESTAMP '2025-03-01'), []) AS test
    FROM archive_readings
    GROUP BY ALL
),
learned AS (
    SELECT *, len(training) AS training_readings, len(test) AS test_readings, len(training) >= 30 AS is_learned,
           if(is_learned, training[(90 * len(training) + 99) // 100], 70) AS info_from,
           if(is_learned, training[(95 * len(training) + 99) // 100], 80) AS warning_from,
           if(is_learned, training[(99 * len(training) + 99) // 100], 90) AS critical_from
    FROM series
)
SELECT * EXCLUDE (training, test),
       len([it FOR it IN test IF it >= info_from]) AS learned_alerts,
       len([it FOR it IN test IF it >= critical_from]) AS learned_criticals,
       len([it FOR it IN test IF it >= 70]) AS fixed_alerts,
       len([it FOR it IN test IF it >= 90]) AS fixed_criticals
FROM learned
