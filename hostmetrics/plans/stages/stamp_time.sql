SELECT sample_id, regexp_replace(strftime(sampled_at, '%Y-%m-%dT%H:%M:%S.%f'), '[.]?0*$', '') AS header_time
FROM host_samples
