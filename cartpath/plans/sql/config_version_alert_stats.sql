SELECT v.channel, v.config_seq, count(j.path_id) AS judged, count(j.path_id) FILTER (WHERE j.alert) AS alerts,
       CASE WHEN count(j.path_id) > 0 THEN (count(j.path_id) FILTER (WHERE j.alert)) / count(j.path_id) END AS alert_rate
FROM versions v LEFT JOIN judged j ON j.config_seq = v.config_seq
GROUP BY v.channel, v.config_seq
