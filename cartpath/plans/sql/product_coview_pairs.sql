SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS paths
FROM (SELECT DISTINCT s.user_id, s.channel, s.path_id, s.product_id FROM segmented s
      JOIN closed c USING (user_id, channel, path_id)
      WHERE s.event_type = 'VIEW_PRODUCT' AND s.product_id IS NOT NULL) a
JOIN (SELECT DISTINCT s.user_id, s.channel, s.path_id, s.product_id FROM segmented s
      JOIN closed c USING (user_id, channel, path_id)
      WHERE s.event_type = 'VIEW_PRODUCT' AND s.product_id IS NOT NULL) b
  ON a.user_id = b.user_id AND a.channel = b.channel AND a.path_id = b.path_id AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 5
