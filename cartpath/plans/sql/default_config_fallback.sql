SELECT user_id, channel, path_id, closed_at, purchase_path_length,
       map_from_entries(list_filter([
           {'k': 'ADD_TO_CART', 'v': adds}, {'k': 'PURCHASE', 'v': purchases},
           {'k': 'REMOVE_FROM_CART', 'v': removes}, {'k': 'VIEW_PRODUCT', 'v': views}],
           lambda x: x.v > 0)) AS event_type_counts,
       config_seq IS NULL AS used_default
FROM judged
WHERE CASE WHEN config_seq IS NULL THEN 0 < 10 AND purchase_path_length > 4 ELSE alert END
