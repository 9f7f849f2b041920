SELECT user_id, channel, path_id, opened_at, closed_at, purchase_path_length, views, adds, removes, config_seq, alert
FROM judged
