SELECT user_id, CAST(count(DISTINCT channel) AS INTEGER) AS channels, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'PURCHASE') AS purchases
FROM events GROUP BY user_id HAVING count(DISTINCT channel) >= 2
