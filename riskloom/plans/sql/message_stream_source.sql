SELECT topic_partition, topic_offset, sent_at, payload FROM messages
