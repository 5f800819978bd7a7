WITH arrived AS (
    SELECT route, sent_at, arrived_at
    FROM routed_messages
    LEFT JOIN (SELECT topic_partition, topic_offset, min(arrived_at) AS arrived_at FROM topic_arrivals GROUP BY ALL)
        USING (topic_partition, topic_offset)
),
timed AS (
    SELECT *, if(arrived_at IS NULL, NULL, max(sent_at) OVER earlier - sent_at) AS lateness FROM arrived
    WINDOW earlier AS (ORDER BY arrived_at NULLS LAST RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT limit_minutes, count(*) FILTER (lateness > to_minutes(limit_minutes)) AS later_messages,
       count(*) FILTER (lateness > to_minutes(limit_minutes) AND route = 'alert') AS later_alerts,
       later_messages / greatest(count(arrived_at), 1) AS later_share,
       count(route) - count(arrived_at) AS untimed_messages
FROM unnest([1, 10, 60, 360, 1440, 2880, 5760, 10080]) limits(limit_minutes) LEFT JOIN timed ON true
GROUP BY limit_minutes
