SELECT seq, arrival_ts, user_id, channel, event_type, event_time, data FROM events
