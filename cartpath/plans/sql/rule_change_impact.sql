SELECT v.channel, v.config_seq, v.prev_seq AS prev_config_seq,
       count(j.path_id) AS judged,
       count(j.path_id) FILTER (WHERE j.alert) AS alerts,
       count(j.path_id) FILTER (WHERE v.prev_hist < 10 AND j.purchase_path_length > v.prev_max) AS alerts_under_previous
FROM (
    SELECT *, lag(config_seq) OVER w AS prev_seq, lag(history_purchase_times) OVER w AS prev_hist,
           lag(max_purchase_path_length) OVER w AS prev_max
    FROM versions WINDOW w AS (PARTITION BY channel ORDER BY valid_from, config_seq)
) v
LEFT JOIN judged j ON j.config_seq = v.config_seq
WHERE v.prev_seq IS NOT NULL
GROUP BY v.channel, v.config_seq, v.prev_seq
