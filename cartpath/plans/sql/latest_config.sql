SELECT channel, config_seq, valid_from, register_date, history_purchase_times, max_purchase_path_length
FROM versions WHERE valid_to IS NULL
