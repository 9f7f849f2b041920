SELECT channel, count(*) AS paths, avg(d) AS avg_duration_s, max(d) AS max_duration_s,
       count(*) FILTER (WHERE d > 86400) AS multi_day
FROM (SELECT channel, (epoch_us(closed_at) - epoch_us(opened_at)) / 1000000.0 AS d FROM closed)
GROUP BY channel
