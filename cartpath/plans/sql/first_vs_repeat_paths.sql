SELECT channel, count(*) FILTER (WHERE path_id = 0) AS first_paths,
       avg(purchase_path_length) FILTER (WHERE path_id = 0) AS avg_first_length,
       count(*) FILTER (WHERE path_id >= 1) AS repeat_paths,
       avg(purchase_path_length) FILTER (WHERE path_id >= 1) AS avg_repeat_length
FROM closed GROUP BY channel
