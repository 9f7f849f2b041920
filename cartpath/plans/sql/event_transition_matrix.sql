SELECT channel, from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY channel, from_type) AS probability
FROM (
    SELECT channel, event_type AS to_type,
           lag(event_type) OVER (PARTITION BY user_id, channel, path_id ORDER BY arrival_ts, seq) AS from_type
    FROM segmented
) WHERE from_type IS NOT NULL
GROUP BY channel, from_type, to_type
