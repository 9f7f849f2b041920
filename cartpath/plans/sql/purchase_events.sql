SELECT seq, arrival_ts, user_id, channel, event_time FROM events WHERE event_type = 'PURCHASE'
