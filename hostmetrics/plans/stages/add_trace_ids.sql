SELECT sample_id, resource_name, trace_id FROM sample_messages
