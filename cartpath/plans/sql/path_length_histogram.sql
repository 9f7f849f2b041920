SELECT channel, purchase_path_length, count(*) AS paths FROM closed GROUP BY ALL
