SELECT sample_id, 'host-capacity' AS topic, printf('Server-%02d', host_id) AS msg_key,
       to_json({
           header: {
               type: 'HOST_CAPACITY',
               source: 'capacity-export',
               traceId: concat_ws('-', h[1:8], h[9:12], '3' || h[14:16], '8' || h[18:20], h[21:32]),
               timestamp: regexp_replace(strftime(sampled_at, '%Y-%m-%dT%H:%M:%S.%f'), '[.]?0*$', ''),
               version: 'v2'
           },
           body: struct_pack(host_id, mem_total_bytes, mem_free_bytes, disk_total_bytes, disk_usable_bytes)
       })::VARCHAR AS msg_value
FROM (SELECT DISTINCT *, md5(sample_id::VARCHAR) AS h FROM host_samples)
