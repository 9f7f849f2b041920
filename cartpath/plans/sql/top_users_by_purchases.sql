SELECT CAST(rnk AS INTEGER) AS rank, user_id, purchases, channels FROM (
    SELECT user_id, count(*) AS purchases, CAST(count(DISTINCT channel) AS INTEGER) AS channels,
           row_number() OVER (ORDER BY count(*) DESC, user_id COLLATE "C") AS rnk
    FROM events WHERE event_type = 'PURCHASE' GROUP BY user_id
) WHERE rnk <= 20
