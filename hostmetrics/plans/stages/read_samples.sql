SELECT * FROM host_samples
