SELECT min(seq) AS first_seq, CAST(count(*) AS INTEGER) AS copies,
       min(arrival_ts) AS first_arrival_ts, max(arrival_ts) AS last_arrival_ts
FROM ev_msg WHERE value IS NOT NULL AND value <> ''
GROUP BY value HAVING count(*) >= 2
