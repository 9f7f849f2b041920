SELECT channel, CAST(rnk AS INTEGER) AS rank, user_id, path_id, purchase_path_length, closed_at
FROM (SELECT *, row_number() OVER (PARTITION BY channel
          ORDER BY purchase_path_length DESC, closed_at, user_id COLLATE "C", path_id) AS rnk FROM closed)
WHERE rnk <= 10
