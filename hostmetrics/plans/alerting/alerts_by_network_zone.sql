WITH addresses AS (
    SELECT address, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS number
    FROM (
        SELECT address, try_cast(string_split(address, '.') AS BIGINT[]) AS o
        FROM (
            SELECT ip_address AS address FROM metric_history UNION SELECT split_part(cidr, '/', 1) FROM network_ranges
        )
    )
    WHERE regexp_full_match(address, '\d{1,3}(\.\d{1,3}){3}') AND list_max(o) <= 255
),
usable AS MATERIALIZED (
    SELECT cidr, zone_name, number AS network, try_cast(split_part(cidr, '/', 2) AS INTEGER) AS bits
    FROM network_ranges JOIN addresses ON address = split_part(cidr, '/', 1)
    WHERE regexp_full_match(cidr, '[^/]*/\d+') AND bits <= 32
),
zones AS (
    SELECT address AS ip_address, first(zone_name ORDER BY bits DESC, cidr) AS best_zone
    FROM addresses JOIN usable ON number >> (32 - bits) = network >> (32 - bits)
    GROUP BY address
)
SELECT coalesce(best_zone, 'unknown') AS zone_name, resource_name, count(*) AS readings,
       count(*) FILTER (usage_percent >= 70) AS alerts, count(*) FILTER (usage_percent >= 90) AS criticals,
       count(DISTINCT server_name) AS servers
FROM archive_readings LEFT JOIN zones USING (ip_address)
GROUP BY ALL
