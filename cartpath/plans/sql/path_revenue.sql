SELECT c.user_id, c.channel, c.path_id, c.purchase_path_length, c.views, s.product_id, s.price, s.amount
FROM closed c JOIN segmented s
  ON s.user_id = c.user_id AND s.channel = c.channel AND s.path_id = c.path_id AND s.event_type = 'PURCHASE'
