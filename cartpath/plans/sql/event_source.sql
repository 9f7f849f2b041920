SELECT DISTINCT seq, timezone('UTC', arrival_ts) AS arrival_ts, topic_partition, msg_key, value FROM event_messages
