SELECT 'event' AS source, seq, arrival_ts, reason, value FROM ev_classified WHERE reason IS NOT NULL
UNION ALL
SELECT 'config' AS source, seq, arrival_ts, reason, value FROM cfg_classified WHERE reason IS NOT NULL
