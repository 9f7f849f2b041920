SELECT p.user_id, p.channel,
       sum(p.purchase_path_length) AS events,
       sum(p.purchases) AS purchases,
       count(*) FILTER (WHERE j.alert) AS alerts,
       CAST(coalesce(max(CASE WHEN p.closed_at IS NULL THEN p.purchase_path_length END), 0) AS INTEGER) AS open_length,
       min(p.opened_at) AS first_arrival_ts,
       max(p.last_arrival_ts) AS last_arrival_ts
FROM paths p LEFT JOIN judged j USING (user_id, channel, path_id)
GROUP BY p.user_id, p.channel
