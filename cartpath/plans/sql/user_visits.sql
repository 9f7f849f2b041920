SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'PURCHASE') AS purchases, CAST(count(DISTINCT channel) AS INTEGER) AS channels
FROM (
    SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS visit
    FROM (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, seq) <= INTERVAL 30 MINUTE
                         THEN 0 ELSE 1 END AS is_start FROM events)
)
GROUP BY user_id, visit
