-- Tickets that overlap or follow each other within a minute, as one outage each.
WITH closed AS (
    SELECT outage_id, host_id, started_at, if(ended_at >= started_at, ended_at, coalesce(
        (SELECT min(sampled_at) FROM host_samples WHERE host_id = ticket.host_id AND sampled_at > started_at),
        started_at
    )) AS ended_at
    FROM host_outages ticket
),
flagged AS (
    SELECT *, started_at <= INTERVAL 1 MINUTE + max(ended_at) OVER (
        PARTITION BY host_id ORDER BY started_at, outage_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS continues
    FROM closed
)
SELECT host_id, min(outage_id) AS outage_id, min(started_at) AS started_at, max(ended_at) AS ended_at,
       count(*) AS tickets
FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY host_id ORDER BY started_at) AS outage FROM flagged)
GROUP BY host_id, outage
