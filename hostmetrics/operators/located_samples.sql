-- Distinct samples that have a host and a time.
SELECT DISTINCT * FROM host_samples WHERE host_id IS NOT NULL AND sampled_at IS NOT NULL
