WITH grid AS (
    SELECT ['CPU', 'Memory', 'Disk'][cell // 240 + 1] AS resource_name,
           (cell // 10 % 24)::INTEGER AS hour_of_day, (cell % 10 * 10)::INTEGER AS band_start
    FROM range(720) cells(cell)
),
banded AS (
    SELECT *, hour(sampled_at) AS hour_of_day, least(floor(usage / 10) * 10, 90) AS band_start FROM sample_readings
)
SELECT grid.*, count(usage) AS readings, count(DISTINCT host_id) AS hosts,
       count(usage) / nullif(sum(count(usage)) OVER (PARTITION BY grid.resource_name, grid.hour_of_day), 0) AS share
FROM grid LEFT JOIN banded USING (resource_name, hour_of_day, band_start)
GROUP BY grid.resource_name, grid.hour_of_day, grid.band_start
