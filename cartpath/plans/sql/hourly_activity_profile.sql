SELECT channel, CAST(hour(arrival_ts) AS INTEGER) AS hour, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'PURCHASE') AS purchases,
       CAST(count(DISTINCT CAST(arrival_ts AS DATE)) AS INTEGER) AS days_active
FROM events GROUP BY ALL
