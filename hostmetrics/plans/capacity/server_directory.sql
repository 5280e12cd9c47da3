WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY server_name, ip_address) AS uses,
           lag(ip_address IGNORE NULLS) OVER (PARTITION BY server_name ORDER BY published_at, trace_id) AS moved_from
    FROM (SELECT DISTINCT * FROM metric_history WHERE server_name IS NOT NULL)
)
SELECT server_name, count(*) AS messages, min(published_at) AS first_seen, max(published_at) AS last_seen,
       count(DISTINCT ip_address) AS addresses, count(*) FILTER (ip_address <> moved_from) AS address_changes,
       last(ip_address ORDER BY published_at, trace_id) FILTER (ip_address IS NOT NULL) AS latest_address,
       first(ip_address ORDER BY uses DESC, ip_address) FILTER (ip_address IS NOT NULL) AS usual_address
FROM records
GROUP BY server_name
