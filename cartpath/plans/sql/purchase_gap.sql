SELECT c.user_id, c.channel, c.path_id, (epoch_us(c.closed_at) - epoch_us(p.closed_at)) / 1000000.0 AS gap_s
FROM closed c JOIN closed p ON p.user_id = c.user_id AND p.channel = c.channel AND p.path_id = c.path_id - 1
