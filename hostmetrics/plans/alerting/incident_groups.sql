WITH RECURSIVE critical AS (SELECT * FROM archive_readings WHERE usage_percent >= 90),
sharing AS (
    SELECT trace_id, published_at, unnest(['server ' || server_name, 'address ' || ip_address]) AS shared FROM critical
),
links AS MATERIALIZED (
    SELECT DISTINCT a.trace_id AS source, b.trace_id AS target
    FROM sharing a JOIN sharing b USING (shared)
    WHERE abs(epoch_us(a.published_at) - epoch_us(b.published_at)) <= 120000000
),
-- Every id spreads to the greater ids that it is linked with. The smallest of an incident reaches all of it.
reached(trace_id, label) AS (
    SELECT trace_id, trace_id FROM critical
    UNION
    SELECT target, label FROM reached JOIN links ON source = trace_id WHERE label < target
)
SELECT incident_id, min(published_at) AS started_at, max(published_at) AS last_at, count(*) AS readings,
       count(DISTINCT server_name) AS servers, count(DISTINCT ip_address) AS addresses, max(usage_percent) AS peak_usage
FROM critical JOIN (SELECT trace_id, min(label) AS incident_id FROM reached GROUP BY trace_id) USING (trace_id)
GROUP BY incident_id
