SELECT channel, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_rate
FROM (SELECT channel, user_id, count(*) AS n FROM events WHERE event_type = 'PURCHASE' GROUP BY ALL)
GROUP BY channel
