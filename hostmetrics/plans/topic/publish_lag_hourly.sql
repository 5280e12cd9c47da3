SELECT date_trunc('hour', appended_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (delay < 0) AS ahead, count(*) FILTER (delay > 60000000) AS late,
       list_sort(list(delay))[(50 * count(*) + 99) // 100] AS p50_micros,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_micros,
       max(delay) AS max_micros
FROM (SELECT appended_at, epoch_us(appended_at) - epoch_us(published_at) AS delay FROM decoded_messages)
WHERE delay IS NOT NULL
GROUP BY hour_start
