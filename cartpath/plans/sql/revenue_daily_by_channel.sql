SELECT channel, CAST(arrival_ts AS DATE) AS day, count(*) AS purchases, count(amount) AS priced,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS revenue
FROM events WHERE event_type = 'PURCHASE' GROUP BY ALL
