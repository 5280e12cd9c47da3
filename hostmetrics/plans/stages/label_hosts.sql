SELECT sample_id, printf('Server-%02d', host_id) AS server_name, printf('192.168.%d.204', subnet) AS ip_address
FROM host_samples
