SELECT user_id, count(*) AS alerts, CAST(count(DISTINCT channel) AS INTEGER) AS channels,
       max(purchase_path_length) AS max_length, max(closed_at) AS last_closed_at
FROM alerts GROUP BY user_id HAVING count(*) >= 3
