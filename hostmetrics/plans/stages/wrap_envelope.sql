SELECT unnest(header), unnest(body) FROM sample_messages
