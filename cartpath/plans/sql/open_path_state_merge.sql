SELECT user_id, channel, CAST(count(*) FILTER (WHERE closed_at IS NOT NULL) AS BIGINT) AS next_path_id,
       CAST(coalesce(max(purchase_path_length) FILTER (WHERE closed_at IS NULL), 0) AS INTEGER) AS open_length,
       CAST(coalesce(max(views) FILTER (WHERE closed_at IS NULL), 0) AS INTEGER) AS open_view,
       CAST(coalesce(max(adds) FILTER (WHERE closed_at IS NULL), 0) AS INTEGER) AS open_add,
       CAST(coalesce(max(removes) FILTER (WHERE closed_at IS NULL), 0) AS INTEGER) AS open_remove,
       max(last_arrival_ts) AS last_arrival_ts
FROM paths GROUP BY user_id, channel
