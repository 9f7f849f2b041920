SELECT s.user_id, s.channel, s.path_id, p.closed_at,
       list({'seq': s.seq, 'event_type': s.event_type, 'event_time': s.event_time, 'arrival_ts': s.arrival_ts}
            ORDER BY s.arrival_ts, s.seq) AS events
FROM segmented s JOIN paths p USING (user_id, channel, path_id)
GROUP BY s.user_id, s.channel, s.path_id, p.closed_at
