SELECT topic_partition, topic_offset, route, deliveries FROM routed_messages
