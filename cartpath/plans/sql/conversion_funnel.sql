SELECT channel, CAST(arrival_ts AS DATE) AS day, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'VIEW_PRODUCT') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'ADD_TO_CART') AS carters,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'PURCHASE') AS buyers
FROM events GROUP BY ALL
