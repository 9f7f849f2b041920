SELECT seq, user_id, channel, arrival_ts, event_time, watermark,
       epoch_ms(watermark) - epoch_ms(event_time) AS lateness_ms
FROM (
    SELECT *, max(event_time) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 24 HOUR AS watermark
    FROM events
)
WHERE event_time <= watermark
