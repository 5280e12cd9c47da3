SELECT sample_id, resource_name, msg_value FROM publish_backfill
