WITH days AS (
    SELECT *, normal_micros + info_micros + warning_micros + critical_micros AS observed_micros FROM time_in_level
)
SELECT server_name, resource_name, own.level_day, own.observed_micros, own.critical_micros,
       own.critical_micros / own.observed_micros / 1e-2 AS daily_burn,
       sum(other.critical_micros) / sum(other.observed_micros) / 1e-2 AS trailing_burn,
       trailing_burn > 1 AS is_exhausted
FROM days own JOIN days other USING (server_name, resource_name)
WHERE other.level_day BETWEEN own.level_day - 6 AND own.level_day
GROUP BY server_name, resource_name, own.level_day, own.observed_micros, own.critical_micros
