SELECT user_id, channel, purchase_path_length, event_type_counts FROM alerts
