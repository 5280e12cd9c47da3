SELECT DISTINCT sample_id,
       strftime(sampled_at, '%Y-%m-%d %H:%M:%S') AS default_text,
       strftime(sampled_at, '%Y-%m-%d %H:%M:%S.%g') AS millis_text,
       regexp_replace(strftime(sampled_at, '%Y-%m-%dT%H:%M:%S.%f'), '[.]?0*$', '') AS iso_text
FROM host_samples
