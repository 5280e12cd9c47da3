SELECT partition_no, log_offset, was_wrapped, server_name AS new_key, plain_value FROM decoded_messages
