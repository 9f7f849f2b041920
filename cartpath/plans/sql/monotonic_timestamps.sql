SELECT seq, event_time,
       greatest(TIMESTAMP '1970-01-01', coalesce(max(event_time) OVER w_upto, TIMESTAMP '1970-01-01')) AS stamped_time,
       greatest(TIMESTAMP '1970-01-01', coalesce(max(event_time) OVER w_before, TIMESTAMP '1970-01-01'))
           - INTERVAL 3500 MILLISECOND AS watermark,
       event_time <= greatest(TIMESTAMP '1970-01-01', coalesce(max(event_time) OVER w_before, TIMESTAMP '1970-01-01'))
           - INTERVAL 3500 MILLISECOND AS late
FROM events
WINDOW w_upto AS (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       w_before AS (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
