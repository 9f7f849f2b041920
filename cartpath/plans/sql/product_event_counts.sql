SELECT product_id,
       count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT') AS views,
       count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS adds,
       count(*) FILTER (WHERE event_type = 'REMOVE_FROM_CART') AS removes,
       count(*) FILTER (WHERE event_type = 'PURCHASE') AS purchases,
       CAST(sum(amount) FILTER (WHERE event_type = 'PURCHASE') AS DECIMAL(38, 2)) AS revenue
FROM events WHERE product_id IS NOT NULL GROUP BY product_id
