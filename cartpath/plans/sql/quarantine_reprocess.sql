, mended AS (
    SELECT seq, arrival_ts, user_id, channel, event_type FROM events
    UNION ALL
    SELECT seq, arrival_ts, user_id, channel, fixed FROM (
        SELECT *, translate(trim(event_type, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS fixed FROM ev_classified
        WHERE reason IN ('unknown_event_type', 'bad_event_time'))
    WHERE fixed IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
),
said AS (
    SELECT mends, max(seq) FILTER (WHERE event_type = 'PURCHASE') AS purchase_seq, user_id, channel,
           max(arrival_ts) FILTER (WHERE event_type = 'PURCHASE') AS closed_at, CAST(count(*) AS INTEGER) AS length,
           count(*) FILTER (WHERE event_type = 'VIEW_PRODUCT') AS views, count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS adds
    FROM (SELECT *, coalesce(sum(CAST(event_type = 'PURCHASE' AS INTEGER)) OVER (PARTITION BY mends, user_id, channel ORDER BY arrival_ts, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS path
          FROM (SELECT true AS mends, * FROM mended UNION ALL SELECT false, seq, arrival_ts, user_id, channel, event_type FROM events))
    GROUP BY mends, user_id, channel, path
),
alerted AS (
    SELECT s.* FROM said s JOIN versions v ON v.channel = s.channel AND v.valid_from <= s.closed_at AND (v.valid_to IS NULL OR s.closed_at < v.valid_to)
    WHERE v.history_purchase_times < 10 AND s.length > v.max_purchase_path_length
)
SELECT purchase_seq, coalesce(n.user_id, o.user_id) AS user_id, coalesce(n.channel, o.channel) AS channel, coalesce(n.closed_at, o.closed_at) AS closed_at,
       CASE WHEN o.length IS NULL THEN 'added' WHEN n.length IS NULL THEN 'removed' ELSE 'changed' END AS change, o.length AS old_length, n.length AS new_length
FROM (SELECT * FROM alerted WHERE NOT mends) o FULL JOIN (SELECT * FROM alerted WHERE mends) n USING (purchase_seq)
WHERE (o.length, o.views, o.adds) IS DISTINCT FROM (n.length, n.views, n.adds)
