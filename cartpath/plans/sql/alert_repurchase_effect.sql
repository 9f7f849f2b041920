SELECT channel, alert, count(*) AS purchases, count(*) FILTER (WHERE next_at <= closed_at + INTERVAL 7 DAY) AS repurchased,
       count(*) FILTER (WHERE next_at <= closed_at + INTERVAL 7 DAY) / count(*) AS repurchase_share
FROM (SELECT *, lead(closed_at) OVER (PARTITION BY user_id, channel ORDER BY path_id) AS next_at FROM judged)
WHERE closed_at + INTERVAL 7 DAY <= (SELECT max(arrival_ts) FROM ev_msg)
GROUP BY channel, alert
