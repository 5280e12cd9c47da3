SELECT topic, msg_key, msg_value FROM publish_backfill
