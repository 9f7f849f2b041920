SELECT s.user_id, s.channel, s.path_id,
       list({'seq': s.seq, 'event_type': s.event_type, 'event_time': s.event_time}
            ORDER BY s.event_time, s.arrival_ts, s.seq) AS events
FROM segmented s JOIN closed c USING (user_id, channel, path_id)
GROUP BY s.user_id, s.channel, s.path_id
