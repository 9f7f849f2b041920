SELECT i.product_id, count(*) AS interest_paths,
       count(*) FILTER (WHERE p.product_id = i.product_id) AS bought_paths,
       count(*) FILTER (WHERE p.seq IS NOT NULL AND p.product_id IS DISTINCT FROM i.product_id) AS other_paths,
       count(*) FILTER (WHERE p.seq IS NULL) AS open_paths,
       count(*) FILTER (WHERE p.product_id = i.product_id) / count(*) AS conversion
FROM (SELECT DISTINCT user_id, channel, path_id, product_id FROM segmented
      WHERE event_type IN ('VIEW_PRODUCT', 'ADD_TO_CART') AND product_id IS NOT NULL) i
LEFT JOIN (SELECT * FROM segmented WHERE event_type = 'PURCHASE') p USING (user_id, channel, path_id)
GROUP BY i.product_id
