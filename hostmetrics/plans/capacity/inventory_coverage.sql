WITH registered AS (SELECT host_id, min(valid_from) AS registered_at FROM host_placements GROUP BY host_id)
SELECT host_id,
       CASE WHEN count(sample_id) = 0 THEN 'never_reported' WHEN registered_at IS NULL THEN 'unregistered'
            ELSE 'covered' END AS coverage,
       count(DISTINCT sample_id) AS samples, min(sampled_at) AS first_sampled_at, max(sampled_at) AS last_sampled_at,
       registered_at, count(DISTINCT sample_id) FILTER (sampled_at < registered_at) AS samples_before_registration
FROM host_samples FULL JOIN registered USING (host_id)
WHERE host_id IS NOT NULL
GROUP BY host_id, registered_at
