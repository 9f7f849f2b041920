SELECT channel, CAST(arrival_ts AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE event_time <= watermark) AS late,
       (count(*) FILTER (WHERE event_time <= watermark)) / count(*) AS late_share
FROM (
    SELECT *, max(event_time) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 24 HOUR AS watermark
    FROM events
)
GROUP BY channel, CAST(arrival_ts AS DATE)
