SELECT user_id, channel, path_id, closed_at, purchase_path_length FROM closed
