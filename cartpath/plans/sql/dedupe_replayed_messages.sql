SELECT 'event' AS source, seq, CAST(count(*) AS INTEGER) AS copies FROM event_messages GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'config', seq, CAST(count(*) AS INTEGER) FROM config_messages GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'alert', seq, CAST(count(*) AS INTEGER) FROM alert_messages GROUP BY seq HAVING count(*) > 1
