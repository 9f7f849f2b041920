SELECT user_id, channel, path_id, purchase_path_length AS open_length, adds, removes, last_arrival_ts
FROM paths
WHERE closed_at IS NULL AND adds >= 1
  AND last_arrival_ts <= (SELECT max(timezone('UTC', arrival_ts)) FROM event_messages) - INTERVAL 24 HOUR
