SELECT user_id, CAST(sum(n) AS BIGINT) AS events, CAST(count(*) AS INTEGER) AS partitions,
       CAST(sum(n) - max(n) AS BIGINT) AS stray_events, CAST(sum(unkeyed) AS BIGINT) AS unkeyed_events
FROM (SELECT e.user_id, m.topic_partition, count(*) AS n, count(*) FILTER (WHERE m.msg_key IS NULL) AS unkeyed
      FROM events e JOIN (SELECT DISTINCT seq, topic_partition, msg_key FROM event_messages) m USING (seq)
      GROUP BY e.user_id, m.topic_partition)
GROUP BY user_id HAVING count(*) >= 2
