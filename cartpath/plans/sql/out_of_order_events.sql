SELECT user_id, channel, count(*) AS events,
       count(*) FILTER (WHERE prev_max > event_time) AS out_of_order
FROM (
    SELECT *, max(event_time) OVER (PARTITION BY user_id, channel ORDER BY arrival_ts, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM events
)
GROUP BY user_id, channel
HAVING count(*) FILTER (WHERE prev_max > event_time) > 0
