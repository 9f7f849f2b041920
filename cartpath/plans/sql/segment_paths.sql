SELECT seq, user_id, channel, path_id,
       min(CASE WHEN event_type = 'PURCHASE' THEN arrival_ts END) OVER (
           PARTITION BY user_id, channel ORDER BY arrival_ts, seq
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closed_at
FROM segmented
