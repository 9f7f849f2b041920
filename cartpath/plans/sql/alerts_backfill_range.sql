SELECT user_id, channel, path_id, closed_at, purchase_path_length, event_type_counts FROM alerts
WHERE closed_at >= TIMESTAMP '2026-03-10 00:00:00' AND closed_at < TIMESTAMP '2026-03-17 00:00:00'
