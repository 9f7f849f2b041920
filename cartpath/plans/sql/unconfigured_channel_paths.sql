SELECT channel, count(*) AS paths, sum(purchase_path_length) AS events,
       min(closed_at) AS first_closed_at, max(closed_at) AS last_closed_at
FROM judged WHERE config_seq IS NULL GROUP BY channel
