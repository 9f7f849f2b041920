SELECT seq, event_time, epoch_ms(event_time) AS event_time_ms FROM events
