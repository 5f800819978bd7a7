SELECT topic_partition, topic_offset, try(decode(payload)) AS text FROM topic_messages
