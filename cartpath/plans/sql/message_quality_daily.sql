SELECT source, day, outcome, sum(n) AS messages FROM (
    SELECT 'event' AS source, CAST(c.arrival_ts AS DATE) AS day, coalesce(c.reason, 'accepted') AS outcome, 1 AS n
    FROM ev_classified c
    UNION ALL
    SELECT 'event', CAST(timezone('UTC', arrival_ts) AS DATE), 'replay', count(*) - 1
    FROM event_messages GROUP BY seq, arrival_ts
    UNION ALL
    SELECT 'config', CAST(c.arrival_ts AS DATE), coalesce(c.reason, 'accepted'), 1 FROM cfg_classified c
    UNION ALL
    SELECT 'config', CAST(timezone('UTC', arrival_ts) AS DATE), 'replay', count(*) - 1
    FROM config_messages GROUP BY seq, arrival_ts
)
GROUP BY ALL HAVING sum(n) > 0
