SELECT seq, arrival_ts, event_time,
       max(event_time) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 24 HOUR AS watermark
FROM events
