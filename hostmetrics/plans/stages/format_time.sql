SELECT sample_id, strftime(sampled_at, '%Y-%m-%d %H:%M:%S') AS time_text FROM host_samples
