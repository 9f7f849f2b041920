SELECT channel, count(*) AS events,
       count(*) FILTER (WHERE lag_s < 0) AS ahead,
       min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s, avg(lag_s) AS avg_lag_s
FROM (SELECT channel, (epoch_us(arrival_ts) - epoch_us(event_time)) / 1000000.0 AS lag_s FROM events)
GROUP BY channel
