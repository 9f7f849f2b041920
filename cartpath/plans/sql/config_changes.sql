SELECT channel, config_seq, valid_from, valid_to,
       CASE WHEN prev_seq IS NULL THEN 'first' ELSE 'update' END AS change,
       prev_seq AS prev_config_seq, prev_hist AS prev_history_purchase_times, prev_max AS prev_max_purchase_path_length,
       history_purchase_times, max_purchase_path_length,
       CASE WHEN prev_seq IS NOT NULL THEN
           prev_reg IS NOT DISTINCT FROM register_date AND prev_hist IS NOT DISTINCT FROM history_purchase_times
           AND prev_max IS NOT DISTINCT FROM max_purchase_path_length END AS unchanged
FROM (
    SELECT *,
           lag(config_seq) OVER w AS prev_seq, lag(register_date) OVER w AS prev_reg,
           lag(history_purchase_times) OVER w AS prev_hist, lag(max_purchase_path_length) OVER w AS prev_max
    FROM versions WINDOW w AS (PARTITION BY channel ORDER BY valid_from, config_seq)
)
