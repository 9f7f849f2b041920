SELECT v.channel, v.config_seq, v.valid_from, v.valid_to, v.history_purchase_times,
       count(c.path_id) AS purchases_judged,
       count(c.path_id) FILTER (WHERE c.purchase_path_length > v.max_purchase_path_length) AS long_paths
FROM versions v LEFT JOIN closed c
  ON c.channel = v.channel AND v.valid_from <= c.closed_at AND (v.valid_to IS NULL OR c.closed_at < v.valid_to)
WHERE v.history_purchase_times >= 10
GROUP BY ALL
