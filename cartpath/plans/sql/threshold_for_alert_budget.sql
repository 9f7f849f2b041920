SELECT channel, closed_paths, CAST(min(m) AS INTEGER) AS threshold,
       arg_min(over_n, m) / closed_paths AS alert_share
FROM (
    SELECT c.channel, t.m, count(*) OVER (PARTITION BY c.channel, t.m) AS n_rows,
           (SELECT count(*) FROM closed c2 WHERE c2.channel = c.channel AND c2.purchase_path_length > t.m) AS over_n,
           (SELECT count(*) FROM closed c3 WHERE c3.channel = c.channel) AS closed_paths
    FROM (SELECT DISTINCT channel FROM closed) c
    CROSS JOIN (SELECT DISTINCT purchase_path_length AS m FROM closed UNION SELECT 0) t
)
WHERE over_n <= 0.10 * closed_paths
GROUP BY channel, closed_paths
