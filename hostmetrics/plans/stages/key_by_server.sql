SELECT sample_id, resource_name, topic, msg_key FROM publish_backfill
