SELECT user_id, channel, path_id, purchase_path_length, config_seq, history_purchase_times, max_purchase_path_length
FROM judged WHERE alert
