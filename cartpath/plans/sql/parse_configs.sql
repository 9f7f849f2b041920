SELECT config_seq, valid_from, channel, register_date, history_purchase_times, max_purchase_path_length FROM configs
