SELECT seq, arrival_ts, value FROM cfg_msg
