SELECT config_seq, channel, valid_from, valid_to, register_date, history_purchase_times, max_purchase_path_length,
       history_purchase_times >= 10 AS muted
FROM versions
