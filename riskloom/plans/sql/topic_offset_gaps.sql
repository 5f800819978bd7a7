SELECT topic_partition, topic_offset + 1 AS first_missing, lead(topic_offset) OVER along - 1 AS last_missing,
       last_missing - topic_offset AS missing_count, sent_at AS sent_before, lead(sent_at) OVER along AS sent_after
FROM messages
WINDOW along AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0
