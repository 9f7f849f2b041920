SELECT e.seq, e.user_id, e.channel, e.event_type, e.arrival_ts, v.config_seq, v.history_purchase_times, v.max_purchase_path_length
FROM events e LEFT JOIN versions v
  ON v.channel = e.channel AND v.valid_from <= e.arrival_ts AND (v.valid_to IS NULL OR e.arrival_ts < v.valid_to)
